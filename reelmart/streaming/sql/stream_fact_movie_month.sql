-- After the last batch, the streamed fact is the batch fact.
SELECT * FROM fact_movie_month
