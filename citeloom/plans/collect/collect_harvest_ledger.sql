-- uses: harvests
SELECT run_id,
    strftime(make_timestamp(epoch_us(max(ended_at))), '%Y-%m-%dT%H:%M:%SZ') AS date_time_utc,
    string_agg(search_mode, '; ' ORDER BY search_mode) AS modes,
    max(page_count) FILTER (search_mode = 'BROAD') AS broad_pages,
    max(hits_retrieved) FILTER (search_mode = 'BROAD') AS broad_hits,
    max(page_count) FILTER (search_mode = 'PRECISE') AS precise_pages,
    max(hits_retrieved) FILTER (search_mode = 'PRECISE') AS precise_hits,
    sum(hits_retrieved)::BIGINT AS total_hits,
    string_agg(notes, '; ' ORDER BY search_mode) AS notes,
    count(*) = 2 AND bool_and(finished) AS complete
FROM harvests
GROUP BY run_id
