-- The rated months of the fact.
SELECT * EXCLUDE (tag_count) FROM fact_movie_month WHERE rating_count > 0
