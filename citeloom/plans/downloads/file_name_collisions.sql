-- uses: plan_downloads
SELECT file_name, count(*) AS tasks, count(DISTINCT paper_id) AS papers, count(DISTINCT url) AS urls,
    min(row_idx) AS first_row_idx, arg_min(paper_id, row_idx) AS first_paper_id, already_stored
FROM plan_downloads
GROUP BY file_name, already_stored
HAVING papers > 1
