SELECT file_name, octet_length(payload) AS size_bytes, sha256(payload) AS sha256,
    payload[1:5] = '%PDF-'::BLOB AS is_pdf,
    count(*) OVER (PARTITION BY payload) AS copies,
    min(file_name) OVER (PARTITION BY payload) AS first_copy
FROM stored_pdfs
