-- Every month from a movie's first to its last.
WITH calendar AS (
    SELECT
        movie_key,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
    FROM attributed_fact
    GROUP BY movie_key
), gapless AS (
    SELECT movie_key, month_start, coalesce(rating_count, 0) AS rating_count, stars, weight
    FROM calendar
    LEFT JOIN attributed_fact USING (movie_key, month_start)
)
SELECT
    movie_key,
    strftime(month_start, '%Y%m')::BIGINT AS month_key,
    rating_count,
    rating_count - lag(rating_count) OVER so_far AS rating_change,
    (sum(rating_count) OVER last_year)::BIGINT AS ratings_12m,
    sum(stars) OVER last_year / sum(weight) OVER last_year AS mean_rating_12m,
    (sum(rating_count) OVER so_far)::BIGINT AS ratings_to_date
FROM gapless
WINDOW
    so_far AS (PARTITION BY movie_key ORDER BY month_start),
    last_year AS (PARTITION BY movie_key ORDER BY month_start ROWS 11 PRECEDING)
