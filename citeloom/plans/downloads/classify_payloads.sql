-- uses: judged_responses
SELECT url, fetcher, attempt, octet_length(payload) AS size_bytes, is_pdf,
    is_pdf OR coalesce(content_type ILIKE '%pdf%', false) AS probe_ok,
    coalesce(size_bytes < 1024, false) AS is_small
FROM judged_responses
