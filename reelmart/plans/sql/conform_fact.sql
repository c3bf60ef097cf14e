-- A freshly built fact already has the published form.
SELECT * FROM fact_movie_month
