-- Share of each half-step rating value among the ratings of each UTC rating year.
WITH per_value AS (
  SELECT CAST(year(TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp")) AS INTEGER) AS rating_year,
         rating, COUNT(*) AS ratings
  FROM user_ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  GROUP BY 1, 2
)
SELECT rating_year, rating, ratings, ratings / SUM(ratings) OVER (PARTITION BY rating_year) AS share
FROM per_value
