-- Ten equal-width bins between the smallest and largest rating; the last bin holds the maximum.
WITH b AS (SELECT MIN(rating) AS lo, MAX(rating) AS hi, (MAX(rating) - MIN(rating)) / 10 AS w FROM user_ratings),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 11) t(i)),
assigned AS (
  SELECT CASE WHEN b.w = 0 THEN 1
              ELSE 1 + (SELECT COUNT(*) FROM range(1, 10) k(j) WHERE r.rating >= b.lo + j * b.w) END AS bin
  FROM user_ratings r, b WHERE r.rating IS NOT NULL
)
SELECT bins.bin, b.lo + (bins.bin - 1) * b.w AS lower, b.lo + bins.bin * b.w AS upper,
       CAST((SELECT COUNT(*) FROM assigned a WHERE a.bin = bins.bin) AS BIGINT) AS rows
FROM bins, b
