-- uses: validate_manifest, plan_downloads, resolve_url_outcomes
WITH handled AS (
    SELECT *,
        CASE WHEN already_stored OR bool_or(outcome = 'fetched') OVER earlier THEN 'skipped'
             WHEN outcome = 'fetched' THEN 'fetched'
             ELSE 'failed' END AS result
    FROM plan_downloads LEFT JOIN resolve_url_outcomes USING (url)
    WINDOW earlier AS (PARTITION BY file_name ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT row_idx, paper_id, url, file_name, result AS outcome,
    CASE WHEN result = 'failed' AND handled.outcome = 'invalid' THEN 'save_failed_or_invalid_pdf for ' || file_name
         WHEN result = 'failed' THEN 'download failed (all retries) for ' || url END AS reason,
    if(result = 'fetched', fetcher, NULL) AS fetcher,
    if(result = 'fetched', size_bytes, NULL) AS size_bytes,
    if(result = 'fetched', size_bytes < 1024, NULL) AS is_small
FROM handled
UNION ALL BY NAME
SELECT row_idx, paper_id, url, verdict AS outcome, reason FROM validate_manifest WHERE verdict = 'rejected'
