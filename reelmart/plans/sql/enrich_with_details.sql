-- The kept movies with their documents' fields.
SELECT * EXCLUDE (detail_year) REPLACE (coalesce(release_year, detail_year) AS release_year)
FROM enrich_with_imdb
SEMI JOIN kept_movie_keys USING (movie_key)
LEFT JOIN flat_documents ON tmdb_id = tmdbId
