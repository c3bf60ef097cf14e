-- The full fact, with the first and last of three loads that added to each row.
SELECT *
FROM fact_movie_month
JOIN (
    SELECT movie_id AS movie_key, month_key, min(number) AS first_load, max(number) AS last_load
    FROM (
        SELECT
            *,
            CASE
                WHEN landed_sec < epoch(DATE '2023-01-01') THEN 1
                WHEN landed_sec < epoch(DATE '2023-07-01') THEN 2
                ELSE 3
            END AS number
        FROM stacked_events
    )
    GROUP BY ALL
) USING (movie_key, month_key)
