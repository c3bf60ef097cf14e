-- Dimension rows whose known years differ.
SELECT
    *,
    coalesce(title_year, dump_year, detail_year) AS release_year,
    greatest(title_year, dump_year, detail_year) - least(title_year, dump_year, detail_year)
        AS spread
FROM (
    SELECT
        movie_key, imdbId, tmdbId, release_year AS title_year, start_year AS dump_year, detail_year
    FROM dim_movie_base
    LEFT JOIN typed_title_basics ON tconst = printf('tt%07d', imdbId) AND title_type = 'movie'
    LEFT JOIN readable_documents ON tmdb_id = tmdbId
    LEFT JOIN typed_payloads USING (payload)
)
WHERE spread > 0
