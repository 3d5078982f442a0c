-- uses: harvests
SELECT run_id, harvests.search_mode, search_id,
    strftime(make_timestamp(epoch_us(started_at)), '%Y-%m-%dT%H:%M:%SZ') AS date_time_utc,
    query_text, year_range, fields_of_study, publication_types,
    coalesce(page_size, 1000) AS page_size,
    page_files,
    lower(harvests.search_mode) || '-bulk-raw.json' AS merged_file,
    notes,
    NULL::BIGINT AS hits_reported,
    hits_retrieved
FROM harvests LEFT JOIN saved_searches USING (search_id)
