-- uses: selection_metrics
WITH known AS (
    SELECT *,
        quantile_cont(x, 0.05) OVER (PARTITION BY run_id, metric) AS lo,
        quantile_cont(x, 0.95) OVER (PARTITION BY run_id, metric) AS hi
    FROM (SELECT run_id, paper_id, COLUMNS(* EXCLUDE (run_id, paper_id))::DOUBLE FROM selection_metrics)
    UNPIVOT (x FOR metric IN (COLUMNS(* EXCLUDE (run_id, paper_id))))
), scaled AS (
    SELECT run_id, paper_id, metric, (least(greatest(x, lo), hi) - lo) / (hi - lo) AS x
    FROM known
    WHERE hi - lo > 1e-12 * abs(hi)
)
SELECT run_id, paper_id,
    max(x) FILTER (metric = 'pages_minus_refs') AS pages_minus_refs,
    max(x) FILTER (metric = 'references_count') AS references_count,
    max(x) FILTER (metric = 'recency_delay_years') AS recency_delay_years,
    max(x) FILTER (metric = 'cites_per_day') AS cites_per_day,
    max(x) FILTER (metric = 'mean_author_hindex') AS mean_author_hindex
FROM selection_metrics LEFT JOIN scaled USING (run_id, paper_id)
GROUP BY run_id, paper_id
