-- Frequencies of the raw adult and video texts, nulls included.
SELECT 'adult' AS column_name, adult AS value, COUNT(*) AS rows FROM movie_metadata GROUP BY adult
UNION ALL
SELECT 'video' AS column_name, video AS value, COUNT(*) AS rows FROM movie_metadata GROUP BY video
