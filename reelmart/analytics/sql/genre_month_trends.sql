-- Monthly figures per primary genre.
WITH cells AS (
    SELECT
        primary_genre,
        month_key,
        count(*) AS movies,
        sum(rating_count)::BIGINT AS ratings,
        sum(tag_count)::BIGINT AS tags,
        sum(stars) / sum(weight) AS mean_rating
    FROM attributed_fact
    GROUP BY primary_genre, month_key
)
SELECT
    c.*,
    c.ratings / nullif(sum(c.ratings) OVER (PARTITION BY c.month_key), 0) AS rating_share,
    coalesce(earlier.ratings, 0) AS ratings_year_ago
FROM cells AS c
LEFT JOIN cells AS earlier ON earlier.month_key = c.month_key - 100
    AND earlier.primary_genre IS NOT DISTINCT FROM c.primary_genre
