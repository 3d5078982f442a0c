-- uses: paper_id_slots, lost_requests, scan_reference_edges, max_cited_year
WITH asked AS (
    SELECT slots.run_id, paper_id, count(*) AS requests, count(lost.run_id) AS failed_requests
    FROM paper_id_slots AS slots
    LEFT JOIN lost_requests AS lost
        ON lost.run_id = slots.run_id AND endpoint = 'references' AND request_no = 100 * batch_no + slot - 1
    GROUP BY slots.run_id, paper_id
), dated AS (
    SELECT paper_id, count(cited_year) AS years
    FROM reference_lists LEFT JOIN scan_reference_edges USING (paper_id)
    GROUP BY paper_id
)
SELECT run_id, paper_id, requests, failed_requests,
    CASE WHEN failed_requests = requests THEN 'failed' WHEN years IS NULL THEN 'unknown' ELSE 'found' END AS status,
    if(status = 'found', years, NULL) AS dated_references,
    if(status = 'found', newest.max_cited_year, NULL) AS max_cited_year
FROM asked LEFT JOIN dated USING (paper_id) JOIN max_cited_year AS newest USING (run_id, paper_id)
