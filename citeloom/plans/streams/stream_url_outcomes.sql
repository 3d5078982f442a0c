-- uses: resolve_url_outcomes, judged_responses
SELECT outcomes.*, sha256(payload) AS sha256, fetched_at AS succeeded_at
FROM resolve_url_outcomes AS outcomes
LEFT JOIN judged_responses AS winner ON winner.url = outcomes.url AND step = attempts_used AND succeeded
