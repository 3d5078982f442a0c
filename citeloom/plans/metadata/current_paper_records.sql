-- The last record of each paper.
-- uses: identified_paper_records
SELECT * FROM identified_paper_records
QUALIFY record_seq = max(record_seq) OVER (PARTITION BY paper_id)
