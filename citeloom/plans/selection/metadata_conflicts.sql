-- uses: load_hit_tables, current_paper_records
WITH pairs AS (
    SELECT hit_id, run_id, paper_id,
        unnest(['title', 'publication_date', 'year']) AS field_name,
        unnest([hit.title, hit.publication_date, hit.year::VARCHAR]) AS in_hit,
        unnest([known.title, known.publication_date, known.pub_year::VARCHAR]) AS in_record
    FROM load_hit_tables AS hit JOIN current_paper_records AS known ON paper_id = paperId
), cleaned AS (
    SELECT *,
        nullif(trim(regexp_replace(in_hit, '[${white}]+', ' ', 'g'), ' '), '') AS hit_value,
        nullif(trim(regexp_replace(in_record, '[${white}]+', ' ', 'g'), ' '), '') AS record_value
    FROM pairs
)
SELECT hit_id, field_name, run_id, paper_id, if(hit_value IS NULL, 'missing', 'differs') AS conflict,
    hit_value, record_value
FROM cleaned
WHERE record_value IS NOT NULL AND lower(hit_value) IS DISTINCT FROM lower(record_value)
