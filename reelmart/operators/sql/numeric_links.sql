-- Each movie's different pairs of numeric outside ids.
SELECT DISTINCT
    movie_id,
    CASE WHEN regexp_full_match(imdb_id, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND TRY_CAST(imdb_id AS DECIMAL(38, 18)) % 1 = 0
        THEN TRY_CAST(imdb_id AS BIGINT) END AS imdbId,
    tmdb_id AS tmdbId
FROM movie_links
