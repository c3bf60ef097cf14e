-- The catalog movies with enough activity to stay.
SELECT movie_key
FROM movie_activity_stats
WHERE total_ratings >= 20 AND active_months >= 2 AND movie_key IN (SELECT movie_id FROM movies)
