-- Each catalog entry under its key.
SELECT * FROM described_movies
