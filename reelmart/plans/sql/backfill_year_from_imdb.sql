-- The title's year, the dump's, and the one that counts.
SELECT movie_key, imdbId, tmdbId, plain.release_year AS title_year, imdb_start_year, m.release_year
FROM enrich_with_imdb AS m JOIN described_movies AS plain USING (movie_key)
