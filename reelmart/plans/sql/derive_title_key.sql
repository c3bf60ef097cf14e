-- Each dimension row with its title key.
SELECT movie_key, imdbId, tmdbId, imdb_tconst FROM enrich_with_imdb
