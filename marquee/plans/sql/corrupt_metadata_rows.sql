-- Metadata rows whose adult flag is neither True nor False.
SELECT * FROM movie_metadata WHERE adult IS NULL OR adult NOT IN ('True', 'False')
