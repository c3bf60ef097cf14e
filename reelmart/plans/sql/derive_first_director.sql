-- Each title's first director id.
SELECT imdb_tconst, director_ids FROM lookup_directors
