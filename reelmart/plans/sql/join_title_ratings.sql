-- The base dimension with score and votes.
SELECT *
FROM (SELECT *, printf('tt%07d', imdbId) AS imdb_tconst FROM dim_movie_base)
LEFT JOIN project_title_ratings USING (imdb_tconst)
