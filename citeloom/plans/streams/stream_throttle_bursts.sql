WITH pauses AS (
    SELECT *, epoch_us(called_at) - lag(epoch_us(called_at)) OVER (PARTITION BY run_id ORDER BY called_at) AS pause
    FROM (SELECT DISTINCT * FROM lookup_calls WHERE http_status = 429)
), bursts AS (
    SELECT *, count(*) FILTER (pause > 60000000) OVER (PARTITION BY run_id ORDER BY called_at) AS burst_no
    FROM pauses
)
SELECT run_id, min(called_at) AS first_at, max(called_at) AS last_at, count(*) AS calls,
    count(DISTINCT (endpoint, request_no)) AS requests
FROM bursts
GROUP BY run_id, burst_no
