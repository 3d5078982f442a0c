-- uses: search_facets, search_text, corpus_hit_fields
SELECT search_id, paperId,
    row_number() OVER (PARTITION BY search_id ORDER BY paperId) AS hit_no,
    search_mode AS mode,
    corpus_hit_fields.* EXCLUDE (paperId)
FROM search_text
JOIN search_facets USING (search_id, paper_id)
JOIN saved_searches USING (search_id)
JOIN corpus_hit_fields ON paperId = paper_id
