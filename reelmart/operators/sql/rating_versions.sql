-- Ratings on the scale, each once.
SELECT DISTINCT user_id, movie_id, event_sec, rating
FROM movie_ratings
WHERE rating BETWEEN 0.5 AND 5
