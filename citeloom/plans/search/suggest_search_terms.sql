-- uses: search_facets, run_saved_searches, paper_tokens
WITH pools AS (
    SELECT pool.search_id, paper_id, paperId IS NOT NULL AS is_hit,
        count(paperId) OVER search AS hits, count(*) OVER search - count(paperId) OVER search AS missed
    FROM search_facets AS pool
    LEFT JOIN run_saved_searches AS found ON found.search_id = pool.search_id AND paperId = paper_id
    WINDOW search AS (PARTITION BY pool.search_id)
), terms AS (
    SELECT DISTINCT paper_id,
        unnest(tokens || [tokens[n] || ' ' || tokens[n + 1] FOR n IN range(1, len(tokens))]) AS term
    FROM paper_tokens
), counted AS (
    SELECT search_id, term, hits, missed,
        count(*) FILTER (is_hit) AS hit_papers, count(*) FILTER (NOT is_hit) AS other_papers
    FROM pools JOIN terms USING (paper_id)
    GROUP BY ALL
)
SELECT search_id, term,
    (row_number() OVER (PARTITION BY search_id ORDER BY hit_papers * missed - other_papers * hits DESC, term))::INTEGER
        AS term_rank,
    hit_papers, other_papers, hit_papers / hits - other_papers / missed AS score
FROM counted JOIN saved_searches USING (search_id)
WHERE hit_papers >= 2 AND other_papers >= 1 AND hit_papers * missed > other_papers * hits
    AND NOT list_has_all(
        regexp_extract_all(lower(replace(query_text, 'İ', 'i' || chr(775))), '[\p{L}\p{N}]+'), string_split(term, ' ')
    )
QUALIFY term_rank <= 20
