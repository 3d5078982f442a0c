SELECT search_id, paper_id, title, pub_year
FROM saved_searches AS search
JOIN paper_corpus AS paper
    ON CASE WHEN coalesce(year_range, '') = '' THEN true
            WHEN year_range SIMILAR TO '[0-9]{4}(-[0-9]{4})?'
                THEN pub_year BETWEEN TRY_CAST(year_range[:4] AS INT) AND TRY_CAST(year_range[-4:] AS INT)
            WHEN year_range SIMILAR TO '[0-9]{4}-' THEN pub_year >= TRY_CAST(year_range[:4] AS INT)
            WHEN year_range SIMILAR TO '-[0-9]{4}' THEN pub_year <= TRY_CAST(year_range[2:] AS INT)
            ELSE false END
    AND (coalesce(search.fields_of_study, '') = ''
         OR list_has_any(paper.fields_of_study, string_split(search.fields_of_study, ',')))
    AND (coalesce(search.publication_types, '') = ''
         OR list_has_any(paper.publication_types, string_split(search.publication_types, ',')))
