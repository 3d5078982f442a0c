-- uses: current_paper_records
SELECT paper_id, record_seq, fetched_at, title, abstract, external_ids, is_open_access,
    open_access_pdf.url AS pdf_url, journal.pages AS pages, reference_count, citation_count
FROM current_paper_records
