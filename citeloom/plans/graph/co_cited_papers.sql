-- uses: scan_reference_edges
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY cited) AS cited_by
    FROM (SELECT DISTINCT paper_id AS citing, cited_paper_id AS cited FROM scan_reference_edges)
    WHERE cited <> citing
), pairs AS (
    SELECT one.cited AS paper_id, other.cited AS partner_id, count(*) AS co_citations,
        count(*) / sqrt(max(one.cited_by) * max(other.cited_by)) AS strength
    FROM links AS one JOIN links AS other ON one.citing = other.citing AND one.cited <> other.cited
    GROUP BY one.cited, other.cited
    HAVING count(*) >= 2
)
SELECT paper_id, partner_id,
    (row_number() OVER (PARTITION BY paper_id ORDER BY round(strength, 9) DESC, partner_id))::INTEGER AS partner_rank,
    co_citations, strength
FROM pairs
QUALIFY partner_rank <= 10
