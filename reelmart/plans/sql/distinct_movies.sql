-- The number of different dimension rows of each movie.
SELECT movie_key, count(*) AS dimension_rows FROM dim_movie_base GROUP BY movie_key
