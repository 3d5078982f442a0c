-- uses: load_hit_tables
SELECT run_id, paperId AS paper_id, _prov_csv_row AS first_row, mode AS search_mode, title, year,
    count(*) OVER same_paper AS hits
FROM load_hit_tables
WHERE paperId IS NOT NULL
WINDOW same_paper AS (PARTITION BY run_id, paperId)
QUALIFY _prov_csv_row = min(_prov_csv_row) OVER same_paper
