-- uses: landed_pages
SELECT run_id, search_mode, count(*) AS pages_landed, count(*) FILTER (in_chain) AS chain_pages,
    (sum(hits) FILTER (in_chain))::BIGINT AS hits_retrieved,
    max(page_no) FILTER (in_chain) AS last_page_no,
    last_page_no - chain_pages AS missing_pages,
    CASE WHEN bool_and(has_token) THEN 'running'
         WHEN arg_max(page_kind, page_no) FILTER (in_chain) = 'ok' THEN 'finished'
         ELSE 'failed' END AS harvest_state
FROM landed_pages
GROUP BY run_id, search_mode
