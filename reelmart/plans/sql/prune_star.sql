-- The fact rows of kept movies.
SELECT * FROM fact_movie_month SEMI JOIN kept_movie_keys USING (movie_key)
