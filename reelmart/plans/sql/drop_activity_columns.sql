-- The enriched rows of kept movies.
SELECT * FROM enrich_with_imdb SEMI JOIN kept_movie_keys USING (movie_key)
