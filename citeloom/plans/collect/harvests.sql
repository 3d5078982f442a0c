-- One row per run and mode, from its chain pages.
-- uses: landed_pages
SELECT run_id, search_mode,
    arg_min(search_id, page_no) AS search_id,
    min(landed_at) AS started_at,
    max(landed_at) AS ended_at,
    count(*) AS page_count,
    string_agg(file_name, '; ' ORDER BY page_no) AS page_files,
    sum(hits)::BIGINT AS hits_retrieved,
    CASE arg_max(page_kind, page_no)
        WHEN 'error' THEN 'HTTP ' || max(http_status) || ' during bulk fetch; saved error page and aborted.'
        WHEN 'unreadable' THEN 'Unreadable page.' END AS notes,
    arg_max(page_kind = 'ok' AND NOT has_token, page_no) AS finished
FROM landed_pages
WHERE in_chain
GROUP BY run_id, search_mode
