WITH split_at_numbers AS (
    SELECT paper_id, regexp_split_to_array(abstract,
        '\[[${white}]*\p{Nd}+([${white}]*[,–-][${white}]*\p{Nd}+)*[${white}]*\]') AS parts
    FROM paper_corpus
), split_at_names AS (
    SELECT paper_id, parts, regexp_split_to_array(array_to_string(parts, ' '),
        '\([${white}]*[A-Z][A-Za-z.${white}-]{1,60},[${white}]*\p{Nd}{4}[a-z]?[${white}]*\)') AS pieces
    FROM split_at_numbers
)
SELECT paper_id,
    trim(regexp_replace(array_to_string(pieces, ' '), '[${white}]+', ' ', 'g'), ' ') AS text,
    coalesce(len(parts) - 1, 0)::INTEGER AS numeric_markers,
    coalesce(len(pieces) - 1, 0)::INTEGER AS author_year_markers
FROM split_at_names
