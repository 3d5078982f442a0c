-- uses: author_hindex_stats
SELECT * EXCLUDE (authors_listed) FROM author_hindex_stats
