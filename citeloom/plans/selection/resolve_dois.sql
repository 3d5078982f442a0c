-- uses: current_paper_records
SELECT hit_id, coalesce(own_doi, listed_doi, linked_doi) AS doi,
    CASE WHEN own_doi IS NOT NULL THEN 'input'
         WHEN listed_doi IS NOT NULL THEN 'external_ids'
         WHEN linked_doi IS NOT NULL THEN 'url' END AS doi_source
FROM (SELECT hit_id, paper_id, CASE WHEN trim(doi, '${white}') <> '' THEN doi END AS own_doi FROM hit_rows)
LEFT JOIN current_paper_records USING (paper_id)
