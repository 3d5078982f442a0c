-- uses: identified_paper_records
WITH changes AS (
    SELECT paper_id, record_seq, fetched_at, citation_count,
        citation_count IS DISTINCT FROM lag(citation_count) OVER (PARTITION BY paper_id ORDER BY record_seq)
            AS is_change
    FROM identified_paper_records
    WHERE citation_count IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY paper_id ORDER BY record_seq) AS version_no
    FROM changes
)
SELECT paper_id, version_no, citation_count,
    min(record_seq) AS from_seq,
    lead(min(record_seq)) OVER versions AS to_seq,
    arg_min(fetched_at, record_seq) AS fetched_at,
    count(*) AS lookups,
    citation_count - lag(citation_count) OVER versions AS count_change
FROM numbered
GROUP BY paper_id, version_no, citation_count
WINDOW versions AS (PARTITION BY paper_id ORDER BY version_no)
