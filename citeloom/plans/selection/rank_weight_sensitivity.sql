-- uses: paper_rankings, rank_papers
SELECT run_id, left_out,
    count(paper_rank)::INTEGER AS shortlisted,
    (count(paper_rank) FILTER (place <= 20))::INTEGER AS still_shortlisted,
    max(abs(place - paper_rank)) AS largest_shift,
    arg_min(paper_id, place) AS new_best
FROM paper_rankings LEFT JOIN rank_papers USING (run_id, paper_id)
WHERE left_out <> ''
GROUP BY run_id, left_out
