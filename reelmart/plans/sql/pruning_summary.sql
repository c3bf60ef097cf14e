-- The size of each star table before and after pruning.
SELECT
    movies_before, movies_after, movies_before - movies_after AS movies_removed,
    fact_rows_before, fact_rows_after, fact_rows_before - fact_rows_after AS fact_rows_removed,
    months_before, months_after, months_before - months_after AS months_removed
FROM (
    SELECT
        (SELECT count(*) FROM dim_movie_base) AS movies_before,
        (SELECT count(*) FROM dim_movie_base NATURAL JOIN kept_movie_keys) AS movies_after,
        (SELECT count(*) FROM fact_movie_month) AS fact_rows_before,
        (SELECT count(*) FROM prune_star) AS fact_rows_after,
        (SELECT count(*) FROM dim_date) AS months_before,
        (SELECT count(DISTINCT month_key) FROM prune_star) AS months_after
)
