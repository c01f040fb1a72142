-- Type, null count and non-null count of every metadata and ratings column.
SELECT 'movie_metadata' AS table_name, 'adult' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("adult") AS null_count, COUNT("adult") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'belongs_to_collection' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("belongs_to_collection") AS null_count, COUNT("belongs_to_collection") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'budget' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("budget") AS null_count, COUNT("budget") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'genres' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("genres") AS null_count, COUNT("genres") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'homepage' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("homepage") AS null_count, COUNT("homepage") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'id' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("id") AS null_count, COUNT("id") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'imdb_id' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("imdb_id") AS null_count, COUNT("imdb_id") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'original_language' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("original_language") AS null_count, COUNT("original_language") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'original_title' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("original_title") AS null_count, COUNT("original_title") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'overview' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("overview") AS null_count, COUNT("overview") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'popularity' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("popularity") AS null_count, COUNT("popularity") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'poster_path' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("poster_path") AS null_count, COUNT("poster_path") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'production_companies' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("production_companies") AS null_count, COUNT("production_companies") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'production_countries' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("production_countries") AS null_count, COUNT("production_countries") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'release_date' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("release_date") AS null_count, COUNT("release_date") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'revenue' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("revenue") AS null_count, COUNT("revenue") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'runtime' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("runtime") AS null_count, COUNT("runtime") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'spoken_languages' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("spoken_languages") AS null_count, COUNT("spoken_languages") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'status' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("status") AS null_count, COUNT("status") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'tagline' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("tagline") AS null_count, COUNT("tagline") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'title' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("title") AS null_count, COUNT("title") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'video' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("video") AS null_count, COUNT("video") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'vote_average' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("vote_average") AS null_count, COUNT("vote_average") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'movie_metadata' AS table_name, 'vote_count' AS column_name, 'string' AS data_type, COUNT(*) - COUNT("vote_count") AS null_count, COUNT("vote_count") AS non_null_count FROM movie_metadata
UNION ALL
SELECT 'user_ratings', 'userId', 'bigint', COUNT(*) - COUNT("userId"), COUNT("userId") FROM user_ratings
UNION ALL
SELECT 'user_ratings', 'movieId', 'bigint', COUNT(*) - COUNT("movieId"), COUNT("movieId") FROM user_ratings
UNION ALL
SELECT 'user_ratings', 'rating', 'double', COUNT(*) - COUNT("rating"), COUNT("rating") FROM user_ratings
UNION ALL
SELECT 'user_ratings', 'timestamp', 'bigint', COUNT(*) - COUNT("timestamp"), COUNT("timestamp") FROM user_ratings
