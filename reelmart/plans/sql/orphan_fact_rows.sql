-- Unpruned fact rows that the pruned dimensions cannot place.
SELECT *
FROM (
    SELECT
        * EXCLUDE (avg_rating),
        movie_key NOT IN (SELECT movie_key FROM kept_movie_keys) AS missing_movie,
        month_key NOT IN (SELECT month_key FROM prune_star) AS missing_month,
        movie_key IN (SELECT movie_id FROM movies) AS in_catalog
    FROM fact_movie_month
)
WHERE missing_movie OR missing_month
