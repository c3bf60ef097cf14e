-- The five most rated movies of each four-week window.
SELECT
    window_start_sec,
    (row_number() OVER (PARTITION BY window_start_sec ORDER BY count(*) DESC, movie_id))::INT
        AS place,
    movie_id,
    count(*) AS ratings,
    avg(rating) AS mean_rating
FROM (
    SELECT *, (event_sec // 604800 - unnest([0, 1, 2, 3])) * 604800 AS window_start_sec
    FROM movie_ratings
)
GROUP BY window_start_sec, movie_id
QUALIFY place <= 5
