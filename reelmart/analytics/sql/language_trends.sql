-- Yearly figures per original language.
WITH cells AS (
    SELECT
        tmdb_original_language AS original_language,
        year,
        count(DISTINCT movie_key) AS movies,
        sum(rating_count)::BIGINT AS ratings,
        sum(tag_count)::BIGINT AS tags,
        sum(stars) / sum(weight) AS mean_rating,
        ratings / nullif(sum(ratings) OVER (PARTITION BY year), 0) AS rating_share,
        rank() OVER (PARTITION BY year ORDER BY ratings DESC) AS place
    FROM attributed_fact
    GROUP BY tmdb_original_language, year
)
SELECT c.*, earlier.rating_share AS previous_share
FROM cells AS c
LEFT JOIN cells AS earlier ON earlier.year = c.year - 1
    AND earlier.original_language IS NOT DISTINCT FROM c.original_language
