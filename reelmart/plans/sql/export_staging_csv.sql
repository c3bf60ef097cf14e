-- The three staging tables stacked, with empty text as null.
SELECT * REPLACE (
    nullif(title, '') AS title,
    nullif(genres, '') AS genres,
    nullif(primary_genre, '') AS primary_genre,
    nullif(tmdb_fetch_status, '') AS tmdb_fetch_status,
    nullif(tmdb_title, '') AS tmdb_title,
    nullif(tmdb_release_date, '') AS tmdb_release_date,
    nullif(tmdb_original_language, '') AS tmdb_original_language,
    nullif(tmdb_status, '') AS tmdb_status,
    nullif(tmdb_primary_company, '') AS tmdb_primary_company,
    nullif(tmdb_primary_country, '') AS tmdb_primary_country
)
FROM (
    SELECT 'monthly_staging' AS table_name, * FROM monthly_staging
    UNION ALL BY NAME
    SELECT 'movie_activity_stats' AS table_name, * FROM movie_activity_stats
    UNION ALL BY NAME
    SELECT 'tmdb_movies' AS table_name, * FROM flatten_details
)
