-- Dimension rows not known to be anything but a film.
SELECT movie_key, imdbId, tmdbId, title, title_type
FROM dim_movie_base
LEFT JOIN typed_title_basics ON tconst = printf('tt%07d', imdbId)
WHERE coalesce(title_type, 'movie') = 'movie'
