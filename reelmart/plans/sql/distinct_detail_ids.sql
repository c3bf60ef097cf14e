-- The detail ids of kept movies.
SELECT tmdbId AS tmdb_id, count(DISTINCT movie_key) AS movies FROM filter_linked_movies GROUP BY 1
