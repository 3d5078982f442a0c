-- uses: harvests, collect_search_hits
WITH found AS (
    SELECT run_id, mode AS search_mode, list(DISTINCT paperId) AS ids
    FROM collect_search_hits
    WHERE paperId <> ''
    GROUP BY ALL
), series AS (
    SELECT run_id, search_mode, search_id, started_at,
        lag(run_id) OVER in_order AS previous_run_id,
        coalesce(ids, []) AS own,
        coalesce(lag(ids) OVER in_order, []) AS previous,
        coalesce(flatten(list(ids) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), [])
            AS earlier
    FROM harvests LEFT JOIN found USING (run_id, search_mode)
    WINDOW in_order AS (PARTITION BY search_id ORDER BY started_at, run_id, search_mode)
)
SELECT run_id, search_mode, search_id, started_at, previous_run_id,
    len(own) AS papers,
    len(own) - len(list_intersect(own, previous)) AS added,
    len(previous) - len(list_intersect(own, previous)) AS dropped,
    len(own) - len(list_intersect(own, earlier)) AS first_seen
FROM series
