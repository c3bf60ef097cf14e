-- One row per catalog movie in the published form, with empty text as null.
SELECT
    movie_key, movie_id, title, primary_genre, genres,
    coalesce(release_year, detail_year) AS release_year,
    imdbId, imdb_tconst, tmdbId, title_type, is_adult, runtime_minutes, imdb_start_year,
    imdb_genres, imdb_avg_rating, imdb_num_votes, director_name, effective_genres,
    nullif(tmdb_title, '') AS tmdb_title,
    nullif(tmdb_release_date, '') AS tmdb_release_date,
    nullif(tmdb_original_language, '') AS tmdb_original_language,
    tmdb_popularity, tmdb_budget, tmdb_revenue,
    nullif(tmdb_status, '') AS tmdb_status,
    tmdb_vote_average, tmdb_vote_count,
    nullif(tmdb_primary_company, '') AS tmdb_primary_company,
    nullif(tmdb_primary_country, '') AS tmdb_primary_country
FROM enrich_with_imdb
LEFT JOIN flat_documents ON tmdb_id = tmdbId
QUALIFY row_number() OVER (PARTITION BY movie_key ORDER BY imdbId NULLS LAST, tmdbId NULLS LAST) = 1
