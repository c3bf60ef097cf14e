-- The base dimension with its documents' fields.
SELECT * EXCLUDE (detail_year) REPLACE (coalesce(release_year, detail_year) AS release_year)
FROM dim_movie_base LEFT JOIN flat_documents ON tmdb_id = tmdbId
