-- The base dimension with lifetime figures.
SELECT * REPLACE (
    coalesce(total_ratings, 0) AS total_ratings,
    coalesce(total_tags, 0) AS total_tags,
    coalesce(active_months, 0) AS active_months
)
FROM dim_movie_base LEFT JOIN movie_activity_stats USING (movie_key)
