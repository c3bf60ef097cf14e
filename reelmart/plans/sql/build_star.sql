-- The first stage stores the whole fact.
SELECT * FROM fact_movie_month
