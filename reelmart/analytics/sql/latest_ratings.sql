-- The last version of each user's rating of each movie.
SELECT
    user_id, movie_id, rating, event_sec,
    lag(rating) OVER history AS previous_rating,
    first(event_sec) OVER history AS first_sec,
    row_number() OVER history AS versions
FROM rating_versions
WINDOW history AS (PARTITION BY user_id, movie_id ORDER BY event_sec, rating)
QUALIFY lead(rating) OVER history IS NULL
