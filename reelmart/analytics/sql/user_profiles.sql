-- One row per user.
SELECT * REPLACE (coalesce(movies_rated, 0) AS movies_rated)
FROM (
    SELECT
        user_id,
        count(*) FILTER (kind = 'rating') AS rating_rows,
        count(*) FILTER (kind = 'tag') AS tag_rows,
        count(DISTINCT month_key) AS active_months,
        min(event_sec) AS first_sec,
        max(event_sec) AS last_sec
    FROM stacked_events
    GROUP BY user_id
)
LEFT JOIN (
    SELECT user_id, count(*) AS movies_rated, avg(rating) AS mean_rating, avg(crowd) AS crowd_rating
    FROM (SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS crowd FROM current_ratings)
    GROUP BY user_id
) USING (user_id)
LEFT JOIN (
    SELECT user_id, primary_genre AS favourite_genre
    FROM current_ratings
    JOIN described_movies USING (movie_id)
    WHERE primary_genre IS NOT NULL
    GROUP BY user_id, primary_genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, primary_genre) = 1
) USING (user_id)
