-- The requests none of whose calls succeeded.
SELECT run_id, endpoint, request_no
FROM lookup_calls
GROUP BY run_id, endpoint, request_no
HAVING count(*) FILTER (http_status = 200) = 0
