-- uses: enriched_hits
WITH papers AS (
    SELECT *,
        CASE WHEN publication_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND publication_date >= '0001'
             THEN DATE '2027-01-01' - TRY_CAST(publication_date AS DATE) END AS age_days
    FROM enriched_hits
    WHERE paperId IS NOT NULL
    QUALIFY _prov_csv_row = min(_prov_csv_row) OVER (PARTITION BY run_id, paperId)
)
SELECT run_id, paperId AS paper_id,
    pages_total - coalesce(references_pages, 0) AS pages_minus_refs,
    references_count,
    year::BIGINT - _max_cited_year AS recency_delay_years,
    citation_count / if(age_days < 1, 1, age_days) AS cites_per_day,
    mean_author_hindex
FROM papers
