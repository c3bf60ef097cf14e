-- The tagged months of the fact.
SELECT movie_key, month_key, tag_count FROM fact_movie_month WHERE tag_count > 0
