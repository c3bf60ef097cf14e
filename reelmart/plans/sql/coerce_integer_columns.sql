-- Each link's title id as text and as a number.
SELECT
    movie_id,
    imdb_id,
    CASE WHEN regexp_full_match(imdb_id, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND TRY_CAST(imdb_id AS DECIMAL(38, 18)) % 1 = 0
        THEN TRY_CAST(imdb_id AS BIGINT) END AS imdbId
FROM movie_links
