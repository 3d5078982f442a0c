-- uses: paper_id_slots
SELECT run_id, batch_no, count(*)::INTEGER AS id_count, string_agg(paper_id, ',' ORDER BY slot) AS ids
FROM paper_id_slots
GROUP BY run_id, batch_no
