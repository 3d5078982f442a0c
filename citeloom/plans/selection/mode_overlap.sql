WITH counts AS (
    SELECT run_id, count(*) AS hits, count(id) AS with_id, count(DISTINCT id) AS papers,
        count(DISTINCT id) FILTER (search_mode = 'PRECISE') AS precise,
        count(DISTINCT id) FILTER (search_mode <> 'PRECISE') AS broad
    FROM (SELECT *, nullif(paper_id, '') AS id FROM hit_rows)
    GROUP BY run_id
)
SELECT run_id, hits, hits - with_id AS hits_without_id, papers,
    papers - broad AS precise_only, papers - precise AS broad_only, precise + broad - papers AS in_both,
    with_id - papers AS duplicate_hits, in_both / nullif(papers, 0) AS jaccard
FROM counts
