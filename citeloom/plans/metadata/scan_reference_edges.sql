WITH items AS (
    SELECT paper_id, unnest(chosen) AS item, generate_subscripts(chosen, 1)::INTEGER AS item_no
    FROM (SELECT paper_id, if(len(data_items) > 0, data_items, reference_items) AS chosen FROM reference_lists)
)
SELECT paper_id, item_no,
    nullif(item.cited_paper.paper_id, '') AS cited_paper_id,
    coalesce(item.cited_paper.pub_year, item.pub_year) AS cited_year
FROM items
WHERE cited_paper_id IS NOT NULL OR cited_year IS NOT NULL
