-- The base dimension with the first director.
SELECT *
FROM (SELECT *, printf('tt%07d', imdbId) AS imdb_tconst FROM dim_movie_base)
LEFT JOIN lookup_directors USING (imdb_tconst)
