-- Per film, ratings with a user for each half-step value; null where the film never had the value.
SELECT movieId,
  CAST(SUM(CASE WHEN rating = 0.5 THEN CASE WHEN userId IS NOT NULL THEN 1 ELSE 0 END END) AS BIGINT) AS rating_0_5,
  CAST(SUM(CASE WHEN rating = 1.0 THEN CASE WHEN userId IS NOT NULL THEN 1 ELSE 0 END END) AS BIGINT) AS rating_1_0,
  CAST(SUM(CASE WHEN rating = 1.5 THEN CASE WHEN userId IS NOT NULL THEN 1 ELSE 0 END END) AS BIGINT) AS rating_1_5,
  CAST(SUM(CASE WHEN rating = 2.0 THEN CASE WHEN userId IS NOT NULL THEN 1 ELSE 0 END END) AS BIGINT) AS rating_2_0,
  CAST(SUM(CASE WHEN rating = 2.5 THEN CASE WHEN userId IS NOT NULL THEN 1 ELSE 0 END END) AS BIGINT) AS rating_2_5,
  CAST(SUM(CASE WHEN rating = 3.0 THEN CASE WHEN userId IS NOT NULL THEN 1 ELSE 0 END END) AS BIGINT) AS rating_3_0,
  CAST(SUM(CASE WHEN rating = 3.5 THEN CASE WHEN userId IS NOT NULL THEN 1 ELSE 0 END END) AS BIGINT) AS rating_3_5,
  CAST(SUM(CASE WHEN rating = 4.0 THEN CASE WHEN userId IS NOT NULL THEN 1 ELSE 0 END END) AS BIGINT) AS rating_4_0,
  CAST(SUM(CASE WHEN rating = 4.5 THEN CASE WHEN userId IS NOT NULL THEN 1 ELSE 0 END END) AS BIGINT) AS rating_4_5,
  CAST(SUM(CASE WHEN rating = 5.0 THEN CASE WHEN userId IS NOT NULL THEN 1 ELSE 0 END END) AS BIGINT) AS rating_5_0
FROM user_ratings
WHERE movieId IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
GROUP BY movieId
