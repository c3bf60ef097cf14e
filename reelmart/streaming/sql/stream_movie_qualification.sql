-- The first landing second by which a catalog movie meets both thresholds.
SELECT *
FROM (
    SELECT
        movie_id AS movie_key,
        landed_sec AS qualified_sec,
        count(*) FILTER (kind = 'rating') OVER so_far AS total_ratings,
        count(DISTINCT month_key) OVER so_far AS active_months
    FROM stacked_events
    WHERE movie_id IN (SELECT movie_id FROM movies)
    WINDOW so_far AS (PARTITION BY movie_id ORDER BY landed_sec)
)
WHERE total_ratings >= 20 AND active_months >= 2
QUALIFY row_number() OVER (PARTITION BY movie_key ORDER BY qualified_sec) = 1
