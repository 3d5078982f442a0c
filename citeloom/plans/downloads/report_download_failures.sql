-- uses: acquire_documents
SELECT paper_id AS paperId, url, reason FROM acquire_documents WHERE outcome IN ('rejected', 'failed')
