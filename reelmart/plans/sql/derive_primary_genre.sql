-- Each catalog row with its primary genre.
SELECT movie_id, movies.genres, primary_genre FROM movies JOIN described_movies USING (movie_id)
