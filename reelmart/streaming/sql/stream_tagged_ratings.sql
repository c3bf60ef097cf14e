-- Tags and ratings of one user and movie within an hour of each other.
SELECT DISTINCT
    user_id, movie_id,
    tag, t.event_sec AS tag_sec,
    rating, r.event_sec AS rating_sec,
    t.event_sec - r.event_sec AS lag_sec
FROM movie_tags AS t
JOIN movie_ratings AS r USING (user_id, movie_id)
WHERE tag IS NOT NULL AND rating IS NOT NULL AND abs(t.event_sec - r.event_sec) <= 3600
