-- Each distinct response with its place among the six attempts that count, and whether it succeeded.
SELECT *,
    coalesce(payload[1:5] = '%PDF-'::BLOB, false) AS is_pdf,
    CASE WHEN fetcher = 1 AND attempt BETWEEN 1 AND 4 THEN attempt
         WHEN fetcher IN (2, 3) AND attempt = 1 THEN fetcher + 3 END AS step,
    coalesce(step IS NOT NULL AND is_pdf
        AND CASE fetcher WHEN 1 THEN http_status < 400 WHEN 2 THEN http_status BETWEEN 200 AND 299 ELSE true END,
        false) AS succeeded,
    regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://)([^/?#]+)', ['scheme', 'host']) AS parts,
    coalesce(nullif(lower(parts['scheme']) || parts['host'], ''), '(none)') AS origin
FROM (SELECT DISTINCT * FROM fetch_responses)
