-- uses: current_paper_records, current_bylines, upsert_author_records
WITH papers AS (
    SELECT paper_id, min(if(search_mode = 'PRECISE', 'precise', 'remaining')) AS hits
    FROM hit_rows WHERE paper_id <> '' GROUP BY paper_id
), authors AS (
    SELECT author_id, min(hits) AS hits
    FROM current_bylines JOIN papers USING (paper_id) WHERE author_id <> '' GROUP BY author_id
), answers AS (
    SELECT hits, 'paper' AS endpoint, paper_id IN (SELECT paper_id FROM current_paper_records) AS is_known FROM papers
    UNION ALL
    SELECT hits, 'references', paper_id IN (SELECT paper_id FROM reference_lists) FROM papers
    UNION ALL
    SELECT hits, 'author', author_id IN (SELECT author_id FROM upsert_author_records) FROM authors
)
SELECT hits, endpoint, count(*) AS requested, count(*) FILTER (is_known) AS found, 0::BIGINT AS failed
FROM (
    SELECT * FROM answers
    UNION ALL
    -- The logs still lack the ids that the service did not know.
    SELECT 'remaining', endpoint, is_known FROM answers WHERE hits = 'precise' AND NOT is_known
)
GROUP BY hits, endpoint
