-- Each catalog entry once, with its primary genre and title year.
SELECT DISTINCT
    movie_id AS movie_key,
    movie_id,
    nullif(title, '') AS title,
    nullif(genres, '') AS genres,
    CASE WHEN coalesce(genres, '') IN ('', '(no genres listed)') THEN 'Unknown' ELSE nullif(
        regexp_replace(split_part(genres, '|', 1), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''
    ) END AS primary_genre,
    TRY_CAST(regexp_extract(title, '\((\d{4})\)$', 1) AS BIGINT) AS release_year
FROM movies
