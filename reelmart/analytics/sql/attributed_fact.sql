-- The pruned fact beside the published attributes of its movies and months.
SELECT
    *,
    avg_rating * rating_count AS stars,
    CASE WHEN avg_rating IS NOT NULL THEN rating_count END AS weight,
    (floor(release_year / 10) * 10)::BIGINT AS release_decade
FROM prune_star
JOIN finalize_star USING (movie_key)
JOIN dim_date USING (month_key)
