-- Each rating event once.
SELECT DISTINCT user_id, movie_id, event_sec, rating, month_key
FROM stacked_events
WHERE kind = 'rating'
