-- uses: landed_hits
SELECT * EXCLUDE (search_id, landed_at, in_chain) FROM landed_hits
