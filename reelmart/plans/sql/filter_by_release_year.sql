-- Active movies that the title or the dump dates to 2000 or later.
SELECT movie_key, imdbId, tmdbId, release_year, total_ratings, active_months
FROM enrich_with_imdb
JOIN movie_activity_stats USING (movie_key)
WHERE total_ratings >= 20 AND active_months >= 2 AND release_year >= 2000
