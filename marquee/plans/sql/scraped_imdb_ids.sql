-- The link of every scraped record when it is a string, and the first tt-plus-seven-digits id in it.
WITH links AS (
  SELECT src_pos,
         CASE WHEN json_type(record, '$.imdb_link') = 'VARCHAR' THEN record ->> '$.imdb_link' END AS imdb_link
  FROM wiki_movies
)
SELECT src_pos, imdb_link, NULLIF(regexp_extract(imdb_link, 'tt[0-9]{7}'), '') AS imdb_id FROM links
