-- What each pair of thresholds keeps.
SELECT
    min_ratings,
    min_months,
    count(movie_key) AS movies,
    coalesce(sum(active_months), 0)::BIGINT AS fact_rows,
    coalesce(sum(total_ratings), 0)::BIGINT AS ratings,
    coalesce(sum(total_tags), 0)::BIGINT AS tags,
    ratings / nullif((SELECT count(*) FROM movie_ratings), 0) AS rating_share
FROM (
    SELECT min_ratings, unnest([1, 2, 3, 6, 12]) AS min_months
    FROM (SELECT unnest([1, 5, 10, 20, 50, 100]) AS min_ratings)
)
LEFT JOIN (SELECT * FROM movie_activity_stats WHERE movie_key IN (SELECT movie_id FROM movies))
    ON total_ratings >= min_ratings AND active_months >= min_months
GROUP BY min_ratings, min_months
