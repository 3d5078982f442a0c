-- Each paper's tokens, as a list and as text with a space on both sides of each.
-- In Unicode, the lower case of İ is i with a combining dot, which DuckDB's lower leaves out.
SELECT paper_id,
    regexp_extract_all(lower(replace(concat(title, ' ', abstract), 'İ', 'i' || chr(775))), '[\p{L}\p{N}]+')
        AS tokens,
    concat(' ', array_to_string(tokens, ' '), ' ') AS spaced
FROM paper_corpus
