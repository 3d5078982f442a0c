-- Every byline entry of the current paper records.
-- uses: current_paper_records
SELECT paper_id, citation_count, place,
    trim(coalesce(nullif(entry.author_id, ''), entry.author.author_id), '${white}') AS author_id
FROM (
    SELECT paper_id, citation_count, unnest(authors) AS entry, generate_subscripts(authors, 1) AS place
    FROM current_paper_records
)
