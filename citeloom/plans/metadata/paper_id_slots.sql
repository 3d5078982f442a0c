-- Each id of each run with its lookup batch and its place in that batch.
SELECT run_id, paper_id, place // 100 AS batch_no, (place - batch_no * 100 + 1)::INTEGER AS slot
FROM (
    SELECT run_id, paper_id,
        row_number() OVER (PARTITION BY run_id ORDER BY search_mode <> 'PRECISE', hit_id) - 1 AS place
    FROM hit_rows
    WHERE paper_id <> ''
)
