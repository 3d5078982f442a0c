-- Every paper's rank in its run: with all weights (left_out is ''), and without each in turn.
-- uses: scale_metrics
WITH variants AS (
    SELECT *, unnest(['', 'pages_minus_refs', 'references_count', 'recency_delay_years', 'cites_per_day',
                      'mean_author_hindex']) AS left_out
    FROM scale_metrics
), scored AS (
    SELECT run_id, paper_id, left_out,
        round(coalesce(if(left_out = 'pages_minus_refs', 0, 0.30) * pages_minus_refs, 0)
            + coalesce(if(left_out = 'references_count', 0, 0.25) * references_count, 0)
            + coalesce(if(left_out = 'recency_delay_years', 0, 0.20) * (1 - recency_delay_years), 0)
            + coalesce(if(left_out = 'cites_per_day', 0, 0.15) * cites_per_day, 0)
            + coalesce(if(left_out = 'mean_author_hindex', 0, 0.10) * mean_author_hindex, 0), 9) AS score,
        list_count([pages_minus_refs, references_count, recency_delay_years, cites_per_day,
                    mean_author_hindex])::INTEGER AS metrics_used
    FROM variants
)
SELECT *, row_number() OVER (PARTITION BY run_id, left_out ORDER BY score DESC, paper_id) AS place
FROM scored
