-- IMDb ids of the first film records and of kept metadata rows: per side, shared and one-sided.
WITH w AS (
  SELECT DISTINCT NULLIF(regexp_extract(CASE WHEN json_type(record, '$.imdb_link') = 'VARCHAR'
                                             THEN record ->> '$.imdb_link' END, 'tt[0-9]{7}'), '') AS id
  FROM wiki_movies
  WHERE (list_contains(json_keys(record), 'Director') OR list_contains(json_keys(record), 'Directed by'))
    AND list_contains(json_keys(record), 'imdb_link')
    AND NOT list_contains(json_keys(record), 'No. of episodes')
),
k AS (SELECT DISTINCT imdb_id AS id FROM movie_metadata WHERE adult = 'False'),
wi AS (SELECT id FROM w WHERE id IS NOT NULL),
ki AS (SELECT id FROM k WHERE id IS NOT NULL)
SELECT (SELECT COUNT(*) FROM wi) AS wiki_ids, (SELECT COUNT(*) FROM ki) AS kaggle_ids,
       (SELECT COUNT(*) FROM wi WHERE id IN (SELECT id FROM ki)) AS shared_ids,
       (SELECT COUNT(*) FROM wi WHERE id NOT IN (SELECT id FROM ki)) AS wiki_only,
       (SELECT COUNT(*) FROM ki WHERE id NOT IN (SELECT id FROM wi)) AS kaggle_only
