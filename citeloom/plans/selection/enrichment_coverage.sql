-- uses: enriched_hits
WITH filled AS (
    SELECT run_id, unnest([if(mode = 'PRECISE', 'PRECISE', 'BROAD'), 'ALL']) AS scope,
        COLUMNS(['abstract', 'doi', 'open_access_pdf_url', 'pages_total', 'references_count',
                 'citation_count', '_max_cited_year', 'mean_author_hindex']) IS NOT NULL
    FROM enriched_hits
)
SELECT run_id, scope, column_name, count(*) AS total_rows, count(*) FILTER (is_filled) AS filled_rows,
    filled_rows / total_rows AS filled_share
FROM filled UNPIVOT (is_filled FOR column_name IN (COLUMNS(* EXCLUDE (run_id, scope))))
GROUP BY run_id, scope, column_name
