"""Graph analyses of movies and people, linked by audiences, viewing paths, ids and credits."""
