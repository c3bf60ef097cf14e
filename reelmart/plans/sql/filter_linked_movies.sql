-- The kept rows with a detail id.
SELECT * FROM dim_movie_base SEMI JOIN kept_movie_keys USING (movie_key) WHERE tmdbId IS NOT NULL
