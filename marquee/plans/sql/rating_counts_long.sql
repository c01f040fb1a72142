-- Ratings with a user per film and rating value.
SELECT movieId, rating, COUNT(userId) AS count
FROM user_ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId, rating
