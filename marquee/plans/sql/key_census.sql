-- Every key of any scraped record with the number of records holding it.
SELECT key, COUNT(*) AS records
FROM (SELECT DISTINCT src_pos, UNNEST(json_keys(record)) AS key FROM wiki_movies)
GROUP BY key
