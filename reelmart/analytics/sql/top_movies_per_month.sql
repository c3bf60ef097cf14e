-- The first ten of every month's full ranking.
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY month_key ORDER BY rating_count DESC, tag_count DESC, movie_key
        ) AS place
    FROM attributed_fact
    WHERE rating_count > 0
)
SELECT
    r.month_key, r.place::INT AS place, r.movie_key, r.title,
    r.rating_count, r.avg_rating, r.tag_count,
    earlier.place AS previous_place,
    row_number() OVER (PARTITION BY r.movie_key ORDER BY r.month_key) AS months_in_chart
FROM ranked AS r
LEFT JOIN ranked AS earlier
    ON earlier.movie_key = r.movie_key AND earlier.month_start = r.month_start - INTERVAL 1 MONTH
WHERE r.place <= 10
