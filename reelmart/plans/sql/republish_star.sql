-- The keys of the star under the usual thresholds, and under 10 ratings in 12 active months.
WITH released AS (
    SELECT 1 AS edition, movie_key, month_key FROM prune_star
    UNION ALL
    SELECT 2, movie_key, month_key
    FROM fact_movie_month
    JOIN movie_activity_stats USING (movie_key)
    WHERE total_ratings >= 10 AND active_months >= 12 AND movie_key IN (SELECT movie_id FROM movies)
),
listed AS (
    SELECT 'fact_movie_month' AS table_name, * FROM released
    UNION SELECT 'dim_movie', edition, movie_key, NULL FROM released
    UNION SELECT 'dim_date', edition, NULL, month_key FROM released
)
SELECT
    table_name, movie_key, month_key,
    count(*) FILTER (edition = 1) AS rows_before,
    count(*) FILTER (edition = 2) AS rows_after,
    CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'kept' END
        AS change
FROM listed
GROUP BY table_name, movie_key, month_key
