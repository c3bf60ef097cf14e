-- Yearly figures under every genre of a movie.
WITH entries AS (
    SELECT DISTINCT
        movie_key,
        regexp_replace(entry, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS genre
    FROM (
        SELECT movie_key, unnest(string_split_regex(effective_genres, '[,|]')) AS entry
        FROM finalize_star
    )
    WHERE genre NOT IN ('', '(no genres listed)')
)
SELECT
    coalesce(genre, 'Unknown') AS genre,
    year,
    count(DISTINCT movie_key) AS movies,
    sum(rating_count)::BIGINT AS ratings,
    sum(rating_count / coalesce(listed, 1)) AS allocated_ratings,
    sum(stars) / sum(weight) AS mean_rating
FROM attributed_fact
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY movie_key) AS listed FROM entries)
    USING (movie_key)
GROUP BY 1, 2
