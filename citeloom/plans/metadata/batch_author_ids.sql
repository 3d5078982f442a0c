WITH author_ids AS (
    SELECT DISTINCT trim(coalesce(nullif(entry.author_id, ''), entry.author.author_id), '${white}') AS id
    FROM (SELECT unnest(authors) AS entry FROM paper_records)
)
SELECT batch_no, count(*)::INTEGER AS id_count, string_agg(id, ',' ORDER BY id) AS ids
FROM (SELECT id, (row_number() OVER (ORDER BY id) - 1) // 100 AS batch_no FROM author_ids WHERE id <> '')
GROUP BY batch_no
