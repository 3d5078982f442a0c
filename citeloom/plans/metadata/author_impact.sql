-- uses: current_bylines, upsert_author_records
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY cited DESC) AS place
    FROM (SELECT DISTINCT author_id, paper_id, coalesce(citation_count, 0) AS cited FROM current_bylines)
    WHERE author_id <> ''
)
SELECT author_id, author_name, count(*) AS papers, sum(cited)::BIGINT AS citations,
    (count(*) FILTER (cited >= place))::INTEGER AS local_h_index,
    h_index AS reported_h_index
FROM ranked LEFT JOIN upsert_author_records USING (author_id)
GROUP BY author_id, author_name, h_index
