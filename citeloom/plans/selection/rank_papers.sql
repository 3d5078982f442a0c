-- uses: paper_rankings
SELECT run_id, paper_id, place::INTEGER AS paper_rank, score, metrics_used
FROM paper_rankings
WHERE left_out = '' AND place <= 20
