-- Count, mean, sample deviation, extremes and linearly interpolated quartiles of all ratings.
SELECT COUNT(rating) AS count, AVG(rating) AS mean, STDDEV_SAMP(rating) AS stddev, MIN(rating) AS min,
       QUANTILE_CONT(rating, 0.25) AS q1, QUANTILE_CONT(rating, 0.5) AS median,
       QUANTILE_CONT(rating, 0.75) AS q3, MAX(rating) AS max
FROM user_ratings
