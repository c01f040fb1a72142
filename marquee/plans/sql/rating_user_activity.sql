-- Raters and their ratings per activity bucket of ratings per user.
WITH per_user AS (
  SELECT userId, COUNT(*) AS n FROM user_ratings WHERE userId IS NOT NULL GROUP BY userId
)
SELECT CASE WHEN n = 1 THEN '1' WHEN n <= 10 THEN '2-10' WHEN n <= 100 THEN '11-100' ELSE 'over 100' END AS activity,
       COUNT(*) AS users, CAST(SUM(n) AS BIGINT) AS ratings
FROM per_user
GROUP BY 1
