WITH judged AS (
    SELECT row_idx, trim(paper_id, '${white}') AS id, trim(open_access_pdf_url, '${white}') AS url,
        trim(title, '${white}') AS title,
        CASE WHEN id IS NULL OR url IS NULL THEN 'dropped'
             WHEN id = '' OR lower(url) IN ('', 'nan', 'none') THEN 'rejected'
             ELSE 'valid' END AS verdict
    FROM manifest_rows
)
SELECT row_idx, if(verdict = 'rejected' AND id = '', '<row-' || row_idx || '>', id) AS paper_id,
    url, title, verdict,
    CASE WHEN verdict = 'rejected' THEN if(id = '', 'empty paperId', 'missing/invalid URL') END AS reason
FROM judged
