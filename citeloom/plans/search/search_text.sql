-- uses: matching_terms
SELECT search_id, paper_id, count(*)::INTEGER AS terms_matched
FROM matching_terms
GROUP BY search_id, paper_id
HAVING count(DISTINCT group_no) = max(group_count)
