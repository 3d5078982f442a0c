-- uses: paper_tokens
WITH places AS (
    SELECT paper_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM paper_tokens
)
SELECT paper_id,
    count(DISTINCT earlier.place)::INTEGER AS matches,
    min(later.place - earlier.place - 1)::INTEGER AS min_gap,
    min(earlier.place)::INTEGER AS first_position
FROM places AS earlier JOIN places AS later USING (paper_id)
WHERE earlier.token = 'intrusion' AND later.token = 'detection' AND later.place - earlier.place BETWEEN 1 AND 3
GROUP BY paper_id
