-- uses: judged_responses
SELECT url,
    CASE WHEN bool_or(succeeded) THEN 'fetched'
         WHEN bool_or(step = 6 AND payload IS NOT NULL) THEN 'invalid'
         ELSE 'failed' END AS outcome,
    arg_min(fetcher, step) FILTER (succeeded) AS fetcher,
    coalesce(min(step) FILTER (succeeded), 6) AS attempts_used,
    arg_min(octet_length(payload), step) FILTER (succeeded) AS size_bytes
FROM judged_responses
GROUP BY url
