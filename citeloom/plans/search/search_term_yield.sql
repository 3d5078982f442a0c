-- uses: query_terms, matching_terms, run_saved_searches
WITH hits AS (
    SELECT search_id, paperId AS paper_id FROM run_saved_searches
), matched AS (
    SELECT search_id, group_no, term_no, count(*) OVER (PARTITION BY search_id, group_no, paper_id) AS rivals
    FROM matching_terms JOIN hits USING (search_id, paper_id)
)
SELECT search_id, group_no, term_no, term,
    (SELECT count(*) FROM hits WHERE hits.search_id = query_terms.search_id) AS search_hits,
    count(rivals) AS matched,
    count(*) FILTER (rivals = 1) AS sole_matches
FROM query_terms LEFT JOIN matched USING (search_id, group_no, term_no)
GROUP BY search_id, group_no, term_no, term
