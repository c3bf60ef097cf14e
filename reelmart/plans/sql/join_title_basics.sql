-- The base dimension with film basics.
SELECT * EXCLUDE (imdb_avg_rating, imdb_num_votes, director_ids, director_name, effective_genres)
FROM enrich_with_imdb
