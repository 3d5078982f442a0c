-- uses: landed_hits, current_paper_records, author_hindex_stats
SELECT run_id, search_mode, page_no, item_no, paperId, record_seq IS NOT NULL AS has_record,
    coalesce(listed_doi, linked_doi) AS doi, citation_count,
    nullif(open_access_pdf.url, '') AS open_access_pdf_url, pages_total, mean_author_hindex
FROM landed_hits
LEFT JOIN current_paper_records ON paper_id = paperId
LEFT JOIN author_hindex_stats USING (paper_id)
