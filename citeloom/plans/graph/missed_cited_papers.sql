-- uses: scan_reference_edges
WITH found AS (
    SELECT DISTINCT run_id, paper_id FROM hit_rows WHERE paper_id <> ''
), cited AS (
    SELECT run_id, cited_paper_id AS paper_id, count(DISTINCT found.paper_id) AS cited_by
    FROM found JOIN scan_reference_edges USING (paper_id)
    WHERE cited_paper_id IS NOT NULL
    GROUP BY run_id, cited_paper_id
)
SELECT run_id, paper_id AS cited_paper_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY cited_by DESC, paper_id))::INTEGER AS candidate_rank,
    cited_by, title, pub_year
FROM cited ANTI JOIN found USING (run_id, paper_id) LEFT JOIN paper_corpus USING (paper_id)
QUALIFY candidate_rank <= 10
