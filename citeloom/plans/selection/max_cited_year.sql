-- uses: first_hit_per_paper, scan_reference_edges
WITH years AS (
    SELECT run_id, paper_id, year, max(cited_year) AS newest,
        max(cited_year) FILTER (cited_year <= year) AS newest_so_far
    FROM first_hit_per_paper LEFT JOIN scan_reference_edges USING (paper_id)
    GROUP BY run_id, paper_id, year
)
SELECT run_id, paper_id, year AS citing_year,
    CASE WHEN newest IS NOT NULL THEN coalesce(newest_so_far, year, newest) END AS max_cited_year,
    CASE WHEN newest IS NULL THEN 'no_years'
         WHEN year IS NULL THEN 'year_unknown'
         WHEN newest_so_far IS NULL THEN 'all_later'
         ELSE 'usual' END AS basis
FROM years
