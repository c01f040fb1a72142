-- The earliest film record per IMDb id; records without an id form one group.
WITH films AS (
  SELECT src_pos, record,
         NULLIF(regexp_extract(CASE WHEN json_type(record, '$.imdb_link') = 'VARCHAR'
                                    THEN record ->> '$.imdb_link' END, 'tt[0-9]{7}'), '') AS imdb_id
  FROM wiki_movies
  WHERE (list_contains(json_keys(record), 'Director') OR list_contains(json_keys(record), 'Directed by'))
    AND list_contains(json_keys(record), 'imdb_link')
    AND NOT list_contains(json_keys(record), 'No. of episodes')
)
SELECT MIN(src_pos) AS src_pos, imdb_id, arg_min(record, src_pos) AS record FROM films GROUP BY imdb_id
