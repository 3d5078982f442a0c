-- uses: landed_hits
SELECT search_id, paperId AS paper_id, landed_at AS first_seen_at, run_id AS first_run_id, title,
    max(landed_at) OVER same_paper AS last_seen_at, count(*) OVER same_paper AS sightings
FROM landed_hits
WHERE paperId <> ''
WINDOW same_paper AS (PARTITION BY search_id, paperId)
QUALIFY row_number() OVER (same_paper ORDER BY landed_at, run_id, search_mode, page_no, item_no) = 1
