WITH cells AS (
    SELECT *,
        list_transform([pub_year, influential_citation_count, references_pages],
            lambda cell: regexp_extract(trim(cell, '${white}'), '^([+-]?[0-9]+)(\.[0-9]+)?$', 1)) AS numbers,
        list_transform([trim(publication_types, '${white}'), trim(fields_of_study, '${white}')],
            lambda cell: CASE WHEN cell NOT LIKE '[%]' THEN regexp_split_to_array(cell, '[;,|]')
                              WHEN json_valid(cell) THEN json_extract_string(cell, '$[*]')
                              ELSE [cell] END) AS items
    FROM hit_rows
), sets AS (
    SELECT *,
        list_transform(items, lambda tags: list_sort(list_distinct(list_transform(
            list_filter(list_transform(tags, lambda tag: trim(tag, '${white}')), lambda tag: tag <> ''),
            lambda tag: [lower(tag), tag])))) AS sorted
    FROM cells
)
SELECT hit_id, run_id,
    row_number() OVER (PARTITION BY run_id ORDER BY search_mode <> 'PRECISE', hit_id) AS _prov_csv_row,
    nullif(search_mode, '') AS mode, nullif(search_mode, '') AS _mode_display,
    nullif(paper_id, '') AS paperId, nullif(title, '') AS title,
    nullif(publication_date, '') AS publication_date,
    TRY_CAST(numbers[1] AS INTEGER) AS year,
    nullif(array_to_string(list_transform(sorted[1], lambda pair: pair[2]), '; '), '') AS publication_types,
    nullif(array_to_string(list_transform(sorted[2], lambda pair: pair[2]), '; '), '') AS fields_of_study,
    TRY_CAST(numbers[2] AS BIGINT) AS influential_citation_count,
    TRY_CAST(numbers[3] AS BIGINT) AS references_pages
FROM sets
