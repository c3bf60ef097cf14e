-- Each month's ratings, split at midnight before the fourth day of the next month.
SELECT
    month_key,
    count(*) FILTER (NOT late) AS on_time_rows,
    count(*) FILTER (late) AS late_rows,
    count(DISTINCT movie_id) FILTER (late) AS restated_movies,
    avg(rating) FILTER (NOT late) AS closing_mean,
    avg(rating) AS final_mean
FROM (
    SELECT *, landed_sec >= epoch(month_start + INTERVAL 1 MONTH + INTERVAL 3 DAY) AS late
    FROM stacked_events
    JOIN dim_date USING (month_key)
    WHERE kind = 'rating'
)
GROUP BY month_key
