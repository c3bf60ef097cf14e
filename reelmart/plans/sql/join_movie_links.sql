-- Each movie with its outside ids.
SELECT movie_id, title, imdbId, tmdbId FROM dim_movie_base
