-- Every hit of every good page, stale ones included.
-- uses: landed_pages
WITH items AS (
    SELECT run_id, search_mode, page_no, search_id, landed_at, in_chain,
        unnest(range(1, hits + 1))::INTEGER AS item_no,
        unnest(json_extract(page, '$.data[*]')) AS hit
    FROM landed_pages
    WHERE hits > 0
), cells AS (
    SELECT *,
        list_transform([hit -> 'paperId', hit -> 'title', hit -> 'publicationDate'],
            lambda cell: CASE WHEN json_type(cell) = 'VARCHAR' THEN cell ->> '$' END) AS texts,
        list_transform([hit -> 'publicationTypes', hit -> 'fieldsOfStudy'],
            lambda cell: CASE json_type(cell)
                WHEN 'VARCHAR' THEN cell ->> '$'
                WHEN 'ARRAY' THEN coalesce(array_to_string(list_transform(
                    list_filter(json_extract(cell, '$[*]'), lambda tag: json_type(tag) = 'VARCHAR'),
                    lambda tag: tag ->> '$'), '; '), '') END) AS lists
    FROM items
)
SELECT run_id, search_mode, page_no, item_no, search_id, landed_at, in_chain,
    texts[1] AS paperId, texts[2] AS title, texts[3] AS publicationDate,
    TRY_CAST(regexp_extract(texts[3], '^[0-9]{4}') AS INTEGER) AS year,
    lists[1] AS publicationTypes, lists[2] AS fieldsOfStudy,
    CASE WHEN json_type(hit, '$.influentialCitationCount') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(hit ->> 'influentialCitationCount' AS BIGINT) END AS influentialCitationCount
FROM cells
