-- Active users per cohort and month of its life.
SELECT *, active_users / cohort_users AS retention
FROM (
    SELECT
        strftime(first_month, '%Y%m')::BIGINT AS cohort_month,
        date_diff('month', first_month, month_start)::INT AS months_since,
        count(*) AS active_users,
        first(count(*)) OVER (PARTITION BY first_month ORDER BY month_start) AS cohort_users
    FROM user_months
    GROUP BY first_month, month_start
)
