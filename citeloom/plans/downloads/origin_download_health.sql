-- uses: judged_responses, resolve_url_outcomes
SELECT origin, count(*) AS urls,
    count(*) FILTER (fetcher = 1) AS by_fetcher_1,
    count(*) FILTER (fetcher = 2) AS by_fetcher_2,
    count(*) FILTER (fetcher = 3) AS by_fetcher_3,
    count(*) FILTER (outcome = 'invalid') AS invalid,
    count(*) FILTER (outcome = 'failed') AS failed,
    avg((outcome = 'fetched')::INTEGER) AS success_rate,
    avg(attempts_used) AS mean_attempts,
    coalesce(sum(size_bytes), 0)::BIGINT AS bytes_fetched
FROM resolve_url_outcomes JOIN (SELECT DISTINCT url, origin FROM judged_responses) USING (url)
GROUP BY origin
