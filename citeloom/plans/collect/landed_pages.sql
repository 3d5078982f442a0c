-- Every page file with what it holds and whether it is in its chain.
WITH named AS (
    SELECT run_id, file_name, search_id, landed_at,
        upper(split_part(file_name, '-', 1)) AS search_mode,
        TRY_CAST(regexp_extract(file_name, '[0-9]+') AS INTEGER) AS page_no,
        CASE WHEN json_valid(page_json) THEN page_json::JSON END AS page
    FROM search_pages
    WHERE regexp_full_match(file_name, '(broad|precise)-bulk-p(0[1-9]|[1-9][0-9]{1,8})\.json')
), kinds AS (
    SELECT *,
        CASE WHEN json_type(page) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
             WHEN json_type(page, '$.http_status') IN ('BIGINT', 'UBIGINT') THEN 'error'
             ELSE 'ok' END AS page_kind
    FROM named
), described AS (
    SELECT *,
        CASE WHEN page_kind = 'error' THEN TRY_CAST(page ->> 'http_status' AS INTEGER) END AS http_status,
        CASE WHEN page_kind = 'error' AND json_type(page, '$.error') = 'VARCHAR'
             THEN page ->> 'error' END AS error_text,
        coalesce(CASE WHEN page_kind = 'ok' THEN json_array_length(page, '$.data') END, 0)::BIGINT AS hits,
        coalesce(page_kind = 'ok' AND json_type(page, '$.token') = 'VARCHAR' AND (page ->> 'token') <> '',
                 false) AS has_token
    FROM kinds
)
SELECT *,
    coalesce(page_no <= min(page_no) FILTER (NOT has_token) OVER (PARTITION BY run_id, search_mode),
             true) AS in_chain
FROM described
