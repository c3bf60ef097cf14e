-- Active users per month, by how they came to be active.
SELECT
    month_key,
    count(*) AS active_users,
    count(*) FILTER (rated) AS raters,
    count(*) FILTER (tagged) AS taggers,
    count(*) FILTER (first_month = month_start) AS new_users,
    count(*) FILTER (previous_month = month_start - INTERVAL 1 MONTH) AS retained_users,
    active_users - new_users - retained_users AS returning_users
FROM user_months
GROUP BY month_key
