-- uses: validate_manifest
WITH named AS (
    SELECT row_idx, paper_id, url,
        if(title <> '', regexp_replace(title, '[^\p{L}\p{N}]', '_', 'g'), paper_id) || '.pdf' AS file_name,
        regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://)([^/?#]+)', ['scheme', 'host']) AS parts
    FROM validate_manifest
    WHERE verdict = 'valid'
)
SELECT row_idx, paper_id, url, file_name,
    nullif(lower(parts.scheme) || parts.host, '') AS origin,
    origin || '/' AS referer,
    file_name IN (SELECT file_name FROM stored_pdfs WHERE octet_length(payload) > 0) AS already_stored,
    row_number() OVER (PARTITION BY file_name ORDER BY row_idx) AS turn
FROM named
