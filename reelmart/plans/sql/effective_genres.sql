-- Both genre lists, and the one that counts.
SELECT movie_key, imdbId, tmdbId, genres, imdb_genres, effective_genres FROM enrich_with_imdb
