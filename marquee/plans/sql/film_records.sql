-- Scraped records with a director key and a link key and no episode count.
SELECT src_pos, record
FROM wiki_movies
WHERE (list_contains(json_keys(record), 'Director') OR list_contains(json_keys(record), 'Directed by'))
  AND list_contains(json_keys(record), 'imdb_link')
  AND NOT list_contains(json_keys(record), 'No. of episodes')
