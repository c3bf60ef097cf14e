-- The catalog paired with its links.
SELECT * FROM described_movies LEFT JOIN numeric_links USING (movie_id)
