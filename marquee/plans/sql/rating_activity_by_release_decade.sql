-- Rating rows per release decade of the rated film (earliest kept metadata date of its id) and UTC rating year.
WITH released AS (
  SELECT CAST(id AS BIGINT) AS movieId, MIN(CAST(release_date AS DATE)) AS release_date
  FROM movie_metadata
  WHERE adult = 'False' AND id IS NOT NULL
  GROUP BY 1
)
SELECT CAST(floor(year(r.release_date) / 10) * 10 AS INTEGER) AS release_decade,
       CAST(year(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(u."timestamp")) AS INTEGER) AS rating_year,
       COUNT(*) AS ratings
FROM user_ratings u JOIN released r ON u.movieId = r.movieId
GROUP BY 1, 2
