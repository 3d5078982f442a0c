-- uses: enriched_hits, load_hit_tables, lost_requests
WITH failed AS (
    SELECT DISTINCT run_id AS failed_run FROM lost_requests WHERE endpoint IN ('paper', 'author')
)
SELECT dataset.run_id, dataset._prov_csv_row, dataset.paperId,
    failed_run IS NULL AS enriched,
    if(enriched, dataset.abstract, nullif(cells.abstract, '')) AS abstract,
    if(enriched OR trim(cells.doi, '${white}') <> '', dataset.doi, NULL) AS doi,
    if(enriched, citation_count, NULL) AS citation_count,
    if(enriched, pages_total, NULL) AS pages_total,
    if(enriched, _max_cited_year, NULL) AS _max_cited_year,
    if(enriched, mean_author_hindex, NULL) AS mean_author_hindex
FROM enriched_hits AS dataset
JOIN load_hit_tables USING (run_id, _prov_csv_row)
JOIN hit_rows AS cells USING (hit_id)
LEFT JOIN failed ON failed_run = dataset.run_id
