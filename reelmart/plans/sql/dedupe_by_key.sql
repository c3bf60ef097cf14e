-- Each movie's row with the smallest outside ids.
SELECT *
FROM dim_movie_base
QUALIFY row_number() OVER (PARTITION BY movie_key ORDER BY imdbId NULLS LAST, tmdbId NULLS LAST) = 1
