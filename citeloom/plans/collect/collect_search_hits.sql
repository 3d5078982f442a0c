-- uses: landed_hits
SELECT run_id, search_mode AS mode,
    row_number() OVER (PARTITION BY run_id, search_mode ORDER BY page_no, item_no) AS hit_no,
    paperId, title, publicationDate, year, publicationTypes, fieldsOfStudy, influentialCitationCount
FROM landed_hits
WHERE in_chain
