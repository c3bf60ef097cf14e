-- Table sizes after each stage of a build whose first attempt stopped in the fourth.
SELECT stage, table_name, row_count, CASE WHEN stage <= 3 THEN 1 ELSE 2 END AS attempt
FROM (
    SELECT
        stage,
        CASE
            WHEN stage <= 2 THEN movies_before
            WHEN stage <= 4 THEN movies_after
            ELSE (SELECT count(*) FROM kept_movie_keys)
        END AS dim_movie,
        CASE WHEN stage <= 2 THEN months_before ELSE months_after END AS dim_date,
        CASE WHEN stage <= 2 THEN fact_rows_before ELSE fact_rows_after END AS fact_movie_month
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS stage FROM pruning_summary)
) UNPIVOT (row_count FOR table_name IN (dim_movie, dim_date, fact_movie_month))
