SELECT file_path,
    file_path ILIKE '%.xml' AS from_folder,
    regexp_full_match(file_path, '[^/]*/[^/]*/[^/]*\.tei\.[^/]*') AS from_glob,
    octet_length(payload) AS size_bytes,
    regexp_replace(file_path, '(?i)(\.grobid\.tei\.xml|\.tei\.xml|\.[^./]*)$', '') || '.txt' AS text_path
FROM tei_files
WHERE from_folder OR from_glob
