-- The dataset but for external_ids, whose canonical spelling at any depth SQL cannot state.
-- uses: load_hit_tables, current_paper_records, resolve_dois, author_hindex_stats, max_cited_year
SELECT hit.run_id, hit.mode, hit.paperId, hit.title, hit.publication_date, hit.year,
    hit.publication_types, hit.fields_of_study, hit.influential_citation_count,
    known.citation_count,
    coalesce(nullif(known.abstract, ''), nullif(cells.abstract, '')) AS abstract,
    resolve_dois.doi,
    known.is_open_access,
    nullif(known.open_access_pdf.url, '') AS open_access_pdf_url,
    nullif(known.journal.pages, '') AS journal_pages_range,
    known.pages_total,
    hit.references_pages,
    known.reference_count AS references_count,
    cited.max_cited_year AS _max_cited_year,
    stats.authors_hindex_list, stats.mean_author_hindex,
    hit._prov_csv_row, hit._mode_display
FROM load_hit_tables AS hit
JOIN hit_rows AS cells USING (hit_id)
JOIN resolve_dois USING (hit_id)
LEFT JOIN current_paper_records AS known ON known.paper_id = hit.paperId
LEFT JOIN author_hindex_stats AS stats ON stats.paper_id = known.paper_id
LEFT JOIN max_cited_year AS cited ON cited.run_id = hit.run_id AND cited.paper_id = known.paper_id
