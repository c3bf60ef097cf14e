-- The films' basics under the dimension's names.
SELECT
    tconst AS imdb_tconst, title_type, is_adult, start_year AS imdb_start_year, runtime_minutes,
    genres AS imdb_genres
FROM filter_feature_titles
