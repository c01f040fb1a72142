-- Ratings with Unix seconds as zone-less timestamps.
SELECT userId, movieId, rating, TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp") AS rated_at
FROM user_ratings
