-- Scores and votes under the dimension's names.
SELECT tconst AS imdb_tconst, average_rating AS imdb_avg_rating, num_votes AS imdb_num_votes
FROM typed_title_ratings
