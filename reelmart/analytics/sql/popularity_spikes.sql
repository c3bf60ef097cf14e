-- Months with five times the ratings of the mean month of the year before.
SELECT
    movie_key, month_key, rating_count, avg_rating,
    year_before / 12 AS baseline,
    rating_count / nullif(baseline, 0) AS lift
FROM (
    SELECT
        *,
        min(month_start) OVER (PARTITION BY movie_key) AS first_month,
        coalesce(sum(rating_count) OVER (
            PARTITION BY movie_key ORDER BY year * 12 + month_number
            RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING
        ), 0) AS year_before
    FROM attributed_fact
)
WHERE date_diff('month', first_month, month_start) >= 12
    AND rating_count >= 5 AND rating_count * 12 >= 5 * year_before
