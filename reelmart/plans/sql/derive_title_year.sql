-- Each catalog row with the year in its title.
SELECT movie_id, movies.title, release_year FROM movies JOIN described_movies USING (movie_id)
