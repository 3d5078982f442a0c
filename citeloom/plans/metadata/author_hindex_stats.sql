-- uses: current_paper_records, current_bylines, upsert_author_records
SELECT paper_id,
    count(place)::INTEGER AS authors_listed,
    count(h_index)::INTEGER AS authors_rated,
    string_agg(h_index, '; ' ORDER BY place) AS authors_hindex_list,
    avg(h_index) AS mean_author_hindex
FROM current_paper_records
LEFT JOIN current_bylines USING (paper_id)
LEFT JOIN upsert_author_records USING (author_id)
GROUP BY paper_id
