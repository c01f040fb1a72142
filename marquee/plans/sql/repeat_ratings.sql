-- User and film pairs rated more than once: count, first and last value by time, seconds between.
WITH kept AS (
  SELECT userId, movieId, rating, "timestamp" AS ts FROM user_ratings
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY userId, movieId ORDER BY ts, rating) AS first_rank,
            ROW_NUMBER() OVER (PARTITION BY userId, movieId ORDER BY ts DESC, rating DESC) AS last_rank
  FROM kept
)
SELECT userId, movieId, COUNT(*) AS ratings,
       MAX(CASE WHEN first_rank = 1 THEN rating END) AS first_rating,
       MAX(CASE WHEN last_rank = 1 THEN rating END) AS last_rating,
       MAX(ts) - MIN(ts) AS seconds_between
FROM ranked
GROUP BY userId, movieId
HAVING COUNT(*) > 1
