-- Each pair of a term and a paper in which it occurs.
-- uses: query_terms, paper_tokens
SELECT search_id, group_count, group_no, term_no, paper_id
FROM query_terms
JOIN paper_tokens ON CASE WHEN contains(spaced, ' ' || words[1]) THEN regexp_matches(spaced, pattern) END
