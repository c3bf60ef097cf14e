-- The base dimension with what the title dumps add.
SELECT
    m.* REPLACE (coalesce(m.release_year, b.start_year) AS release_year),
    b.title_type,
    b.is_adult,
    b.start_year AS imdb_start_year,
    b.runtime_minutes,
    b.genres AS imdb_genres,
    r.average_rating AS imdb_avg_rating,
    r.num_votes AS imdb_num_votes,
    d.director_ids,
    d.director_name,
    coalesce(m.genres, b.genres) AS effective_genres
FROM (SELECT *, printf('tt%07d', imdbId) AS imdb_tconst FROM dim_movie_base) AS m
LEFT JOIN typed_title_basics AS b ON b.tconst = m.imdb_tconst AND b.title_type = 'movie'
LEFT JOIN typed_title_ratings AS r ON r.tconst = m.imdb_tconst
LEFT JOIN lookup_directors AS d ON d.imdb_tconst = m.imdb_tconst
