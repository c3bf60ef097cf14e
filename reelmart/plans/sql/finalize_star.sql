-- The published movie dimension.
SELECT * FROM conform_dim_movie SEMI JOIN kept_movie_keys USING (movie_key)
