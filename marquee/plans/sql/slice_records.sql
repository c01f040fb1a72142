-- Raw scraped records at positions 3600 to 3604 in source order.
SELECT src_pos, record FROM wiki_movies ORDER BY src_pos LIMIT 5 OFFSET 3600
