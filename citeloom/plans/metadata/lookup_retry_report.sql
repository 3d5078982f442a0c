WITH calls AS (
    SELECT *,
        strftime(make_timestamp(epoch_us(min(called_at) OVER request)), '%Y-%m-%d') AS call_day,
        count(*) OVER request AS tries,
        count(*) FILTER (http_status = 200) OVER request AS successes,
        call_id = min(call_id) OVER request AS stands_for_request
    FROM (SELECT DISTINCT * FROM lookup_calls)
    WINDOW request AS (PARTITION BY run_id, endpoint, request_no)
)
SELECT endpoint, call_day,
    count(*) FILTER (stands_for_request) AS requests,
    count(*) AS calls,
    count(*) FILTER (stands_for_request AND successes = 0) AS failed_requests,
    count(*) FILTER (stands_for_request AND tries > 1) AS retried_requests,
    count(*) FILTER (http_status = 429) AS throttled_calls,
    count(*) FILTER (http_status IS NULL) AS unanswered_calls,
    max(tries) AS most_calls
FROM calls
GROUP BY endpoint, call_day
