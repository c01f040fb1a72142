-- Per UTC calendar year of the rating time: rating rows, distinct raters and films, mean rating.
SELECT CAST(year(TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp")) AS INTEGER) AS year,
       COUNT(*) AS ratings, COUNT(DISTINCT userId) AS raters, COUNT(DISTINCT movieId) AS films,
       AVG(rating) AS mean_rating
FROM user_ratings
GROUP BY 1
