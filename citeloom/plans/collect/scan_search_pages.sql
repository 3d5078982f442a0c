-- uses: landed_pages
SELECT run_id, search_mode, page_no, page_kind, http_status, error_text, hits, has_token, in_chain
FROM landed_pages
