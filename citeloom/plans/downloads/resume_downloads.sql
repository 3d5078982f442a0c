-- uses: acquire_documents, stream_url_outcomes
WITH fetched AS (
    SELECT file_name, 'fetched' AS source, paper_id, task.size_bytes, sha256
    FROM acquire_documents AS task JOIN stream_url_outcomes USING (url)
    WHERE task.outcome = 'fetched'
)
SELECT * FROM fetched
UNION ALL
SELECT file_name, 'kept', NULL, octet_length(payload), sha256(payload)
FROM stored_pdfs ANTI JOIN fetched USING (file_name)
