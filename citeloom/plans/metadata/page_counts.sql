-- uses: current_paper_records
SELECT paper_id, nullif(journal.pages, '') AS journal_pages_range, pages_total
FROM current_paper_records
