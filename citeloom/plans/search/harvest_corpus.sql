-- uses: paper_tokens, corpus_hit_fields
WITH eligible AS (
    SELECT paper_id AS paperId, spaced, regexp_matches(spaced, ' intrusion( [^ ]+){0,2} detection ') AS is_broad
    FROM paper_corpus JOIN paper_tokens USING (paper_id)
    WHERE pub_year BETWEEN 2022 AND 2026
        AND list_contains(fields_of_study, 'Computer Science')
        AND list_contains(publication_types, 'Review')
), found AS (
    SELECT 'BROAD' AS mode, paperId FROM eligible WHERE is_broad
    UNION ALL
    SELECT 'PRECISE', paperId FROM eligible
    WHERE (is_broad OR regexp_matches(spaced, ' (ids |nids |network intrusion)'))
        AND regexp_matches(spaced, ' (review|mapping|survey|taxonomy|overview|state of the art) ')
)
SELECT * FROM found JOIN corpus_hit_fields USING (paperId)
