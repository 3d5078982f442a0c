-- uses: run_saved_searches
WITH yearly AS (
    SELECT search_id, year, count(*) AS papers,
        count(*) FILTER (list_contains(publication_types, 'Review')) AS reviews,
        sum(coalesce(influentialCitationCount, 0))::BIGINT AS influential_citations
    FROM run_saved_searches JOIN paper_corpus ON paper_id = paperId
    WHERE year IS NOT NULL
    GROUP BY search_id, year
)
SELECT yearly.*,
    (sum(yearly.papers) OVER (PARTITION BY yearly.search_id ORDER BY yearly.year))::BIGINT AS papers_so_far,
    yearly.papers / previous.papers - 1 AS growth,
    yearly.papers / sum(yearly.papers) OVER (PARTITION BY yearly.search_id) AS share
FROM yearly
LEFT JOIN yearly AS previous ON previous.search_id = yearly.search_id AND previous.year = yearly.year - 1
