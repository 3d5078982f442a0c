-- Each term of each saved query, with a pattern that finds it in spaced tokens.
WITH query_groups AS (
    SELECT search_id, len(parts) AS group_count, unnest(parts) AS part,
        generate_subscripts(parts, 1)::INTEGER AS group_no
    FROM (SELECT search_id, string_split(query_text, '+') AS parts FROM saved_searches)
), terms AS (
    SELECT search_id, group_count, group_no, unnest(string_split(part, '|')) AS written,
        generate_subscripts(string_split(part, '|'), 1)::INTEGER AS term_no
    FROM query_groups
)
SELECT search_id, group_count, group_no, term_no,
    trim(written, ' ()') AS term,
    regexp_extract_all(lower(replace(split_part(written, '~', 1), 'İ', 'i' || chr(775))), '[\p{L}\p{N}]+') AS words,
    coalesce(TRY_CAST(regexp_extract(written, '^[^~]*~([0-9]+)', 1) AS INTEGER), 0) AS gap,
    CASE WHEN len(words) > 0 THEN
        ' ' || replace(array_to_string(words, ' '), ' ', '( [^ ]+){0,' || gap || '} ')
        || if(contains(written, '*'), '', ' ') END AS pattern
FROM terms
