-- uses: acquire_documents, resolve_url_outcomes, judged_responses
WITH made AS (
    SELECT row_idx, url, unnest(range(1, coalesce(attempts_used, 6) + 1)) AS step
    FROM acquire_documents AS task LEFT JOIN resolve_url_outcomes USING (url)
    WHERE task.outcome IN ('fetched', 'failed')
)
SELECT row_idx, greatest(step - 3, 1)::INTEGER AS fetcher, if(step > 4, 1, step)::INTEGER AS attempt, url,
    succeeded IS NOT NULL AS answered, http_status, content_type, error_text,
    octet_length(payload) AS size_bytes, coalesce(succeeded, false) AS succeeded
FROM made LEFT JOIN judged_responses USING (url, step)
