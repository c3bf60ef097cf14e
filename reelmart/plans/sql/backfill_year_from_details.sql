-- The year before and after the documents are consulted.
SELECT
    movie_key, imdbId, tmdbId, release_year AS earlier_year, tmdb_release_date,
    coalesce(release_year, detail_year) AS release_year
FROM enrich_with_imdb LEFT JOIN flat_documents ON tmdb_id = tmdbId
