SELECT run_id, count(*) AS records_in, count(*) AS records_out,
    count(nullif(paper_id, '')) AS paper_ids_requested,
    count(DISTINCT nullif(paper_id, '')) AS paper_ids_unique,
    '{"pages_minus_refs": 0.3, "references_count": 0.25, "recency_delay_years": 0.2, '
        || '"cites_per_day": 0.15, "mean_author_hindex": 0.1}' AS weights
FROM hit_rows
GROUP BY run_id
