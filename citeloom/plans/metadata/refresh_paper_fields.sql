-- uses: identified_paper_records
SELECT paper_id,
    max(record_seq) AS last_seq,
    arg_max(nullif(abstract, ''), record_seq) AS abstract,
    arg_min(coalesce(listed_doi, linked_doi), record_seq) AS doi,
    arg_max(is_open_access, record_seq) AS is_open_access,
    arg_max(nullif(open_access_pdf.url, ''), record_seq) AS open_access_pdf_url,
    arg_max(journal.pages, record_seq) AS journal_pages_range,
    arg_max(pages_total, record_seq) AS pages_total,
    arg_max(reference_count, record_seq) AS references_count,
    arg_max(citation_count, record_seq) AS citation_count
FROM identified_paper_records
GROUP BY paper_id
