-- uses: scan_reference_edges
SELECT pub_year AS citing_year,
    count(DISTINCT paper_id) AS papers,
    count(*) AS dated_references,
    count(*) FILTER (age < 0) AS future_references,
    quantile_cont(age, 0.5) FILTER (age >= 0) AS median_age,
    quantile_cont(age, 0.9) FILTER (age >= 0) AS p90_age,
    avg((age <= 5)::INTEGER) FILTER (age >= 0) AS recent_share
FROM (
    SELECT paper_id, pub_year, pub_year::BIGINT - cited_year AS age
    FROM scan_reference_edges JOIN paper_corpus USING (paper_id)
)
WHERE age IS NOT NULL
GROUP BY pub_year
