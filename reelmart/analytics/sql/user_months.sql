-- Each user's active months, with their first and their previous one.
SELECT
    user_id,
    month_key,
    month_start,
    bool_or(kind = 'rating') AS rated,
    bool_or(kind = 'tag') AS tagged,
    first(month_start) OVER (PARTITION BY user_id ORDER BY month_key) AS first_month,
    lag(month_start) OVER (PARTITION BY user_id ORDER BY month_key) AS previous_month
FROM stacked_events
JOIN dim_date USING (month_key)
GROUP BY user_id, month_key, month_start
