-- uses: rank_papers, first_hit_per_paper, upsert_paper_records
WITH wanted AS (
    SELECT paper_id AS paperId, pdf_url AS open_access_pdf_url,
        first(hit.title ORDER BY run_id) AS title, count(*) AS runs, min(paper_rank) AS best_rank
    FROM rank_papers
    JOIN first_hit_per_paper AS hit USING (run_id, paper_id)
    JOIN upsert_paper_records USING (paper_id)
    WHERE pdf_url <> ''
    GROUP BY paper_id, pdf_url
)
SELECT row_number() OVER (ORDER BY best_rank, runs DESC, paperId) - 1 AS row_idx, * FROM wanted
