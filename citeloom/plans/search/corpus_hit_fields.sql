-- Each paper as a hit table spells it.
SELECT paper_id AS paperId, title, publication_date AS publicationDate,
    TRY_CAST(regexp_extract(publication_date, '^[0-9]{4}') AS INTEGER) AS year,
    CASE WHEN publication_types IS NOT NULL
         THEN coalesce(array_to_string(publication_types, '; '), '') END AS publicationTypes,
    CASE WHEN fields_of_study IS NOT NULL
         THEN coalesce(array_to_string(fields_of_study, '; '), '') END AS fieldsOfStudy,
    influential_citation_count AS influentialCitationCount
FROM paper_corpus
