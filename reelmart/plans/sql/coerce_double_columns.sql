-- Each title's score as text and as a number.
SELECT tconst, delivered.average_rating, typed.average_rating AS imdb_avg_rating
FROM title_ratings AS delivered JOIN typed_title_ratings AS typed USING (tconst)
