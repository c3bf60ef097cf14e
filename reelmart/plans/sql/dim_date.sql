-- The months with any event.
SELECT
    month_key,
    make_date(month_key // 100, month_key % 100, 1) AS month_start,
    year(month_start) AS year,
    month(month_start) AS month_number,
    monthname(month_start) AS month_name,
    'Q' || quarter(month_start) AS quarter,
    strftime(month_start, '%Y-%m') AS year_month,
    decade(month_start) * 10 AS decade
FROM (SELECT DISTINCT month_key FROM stacked_events)
