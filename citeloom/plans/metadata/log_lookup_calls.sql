-- uses: paper_id_slots, upsert_paper_records
WITH author_ids AS (
    SELECT DISTINCT run_id, trim(coalesce(nullif(entry.author_id, ''), entry.author.author_id), '${white}') AS id
    FROM (
        SELECT run_id, unnest(authors) AS entry
        FROM paper_id_slots JOIN upsert_paper_records USING (paper_id) JOIN paper_records USING (record_seq)
    )
), requested_ids AS (
    SELECT run_id, 1 AS step, 'paper' AS endpoint, batch_no AS request_no FROM paper_id_slots
    UNION ALL
    SELECT run_id, 2, 'author', (row_number() OVER (PARTITION BY run_id ORDER BY id) - 1) // 100
    FROM author_ids WHERE id <> ''
    UNION ALL
    SELECT run_id, 3, 'references', 100 * batch_no + slot - 1 FROM paper_id_slots
), requests AS (
    SELECT *, count(*)::INTEGER AS id_count FROM requested_ids GROUP BY ALL
), statuses AS (
    SELECT run_id, endpoint, request_no, attempt, first(http_status ORDER BY call_id) AS logged_status
    FROM lookup_calls GROUP BY ALL
), possible_attempts AS (
    SELECT *, unnest(generate_series(1, greatest(last_logged + 1, 3)))::INTEGER AS attempt
    FROM requests
    LEFT JOIN (SELECT run_id, endpoint, request_no, max(attempt) AS last_logged FROM statuses GROUP BY ALL)
        USING (run_id, endpoint, request_no)
), judged AS (
    SELECT *, if(last_logged IS NULL, 200, logged_status) AS http_status,
        CASE WHEN http_status = 200 THEN 'ok'
             WHEN http_status IN (429, 500) OR (coalesce(http_status, 503) IN (502, 503) AND attempt < 3) THEN 'retry'
             ELSE 'failed' END AS outcome
    FROM possible_attempts LEFT JOIN statuses USING (run_id, endpoint, request_no, attempt)
), made AS (
    SELECT * FROM judged
    QUALIFY attempt <= min(attempt) FILTER (outcome <> 'retry') OVER (PARTITION BY run_id, endpoint, request_no)
)
SELECT run_id, endpoint, request_no, attempt, id_count, http_status, outcome
FROM made
QUALIFY step <= min(if(outcome = 'failed', step, 3)) OVER (PARTITION BY run_id)
