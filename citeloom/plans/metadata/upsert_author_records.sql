SELECT *
FROM (
    SELECT trim(coalesce(nullif(author_id, ''), author.author_id), '${white}') AS author_id,
        record_seq, fetched_at, author_name, h_index
    FROM author_records
)
WHERE author_id <> ''
QUALIFY record_seq = max(record_seq) OVER (PARTITION BY author_id)
