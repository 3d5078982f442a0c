-- uses: judged_responses
SELECT origin, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS attempts,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status BETWEEN 400 AND 499 AND http_status <> 429) AS client_errors,
    count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (http_status IS NULL AND payload IS NULL) AS unanswered,
    count(*) FILTER (is_pdf) AS pdf_bodies
FROM judged_responses
GROUP BY origin, hour_start
