-- Every log row that has an id, with the page count and the DOI candidates that it yields.
WITH identified AS (
    SELECT * REPLACE (coalesce(nullif(paper_id, ''), paper.paper_id) AS paper_id),
        CASE WHEN json_valid(external_ids) THEN external_ids::JSON END AS ids,
        regexp_extract(journal.pages,
            '^[${white}]*([0-9]{1,18})[${white}]*-[${white}]*([0-9]{1,18})[${white}]*$', ['a', 'b']) AS span,
        TRY_CAST(span['b'] AS BIGINT) - TRY_CAST(span['a'] AS BIGINT) + 1 AS page_span
    FROM paper_records
), candidates AS (
    SELECT *,
        if((ids ->> '$.DOI') <> '', ids -> '$.DOI', ids -> '$.doi') AS listed,
        list_transform(
            [CASE WHEN json_type(listed) = 'VARCHAR' THEN listed ->> '$' END,
             regexp_extract(open_access_pdf.url, '(?i)https?://(?:dx\.)?doi\.(?:org|example)/([^${white}]*)', 1)],
            lambda candidate: lower(trim(trim(regexp_replace(
                trim(candidate, '${white}'), '(?i)^https?://(dx\.)?doi\.(org|example)/', ''), '${white}'), '/'))
        ) AS cleaned
    FROM identified
    WHERE paper_id <> ''
)
SELECT * EXCLUDE (ids, span, page_span, listed, cleaned),
    CASE WHEN page_span > 0 THEN page_span END AS pages_total,
    CASE WHEN contains(cleaned[1], '/') AND NOT contains(cleaned[1], ' ') THEN cleaned[1] END AS listed_doi,
    CASE WHEN contains(cleaned[2], '/') AND NOT contains(cleaned[2], ' ') THEN cleaned[2] END AS linked_doi
FROM candidates
