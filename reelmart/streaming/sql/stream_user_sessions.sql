-- Each user's events, cut wherever they pause for more than half an hour.
WITH paused AS (
    SELECT *, event_sec - lag(event_sec) OVER (PARTITION BY user_id ORDER BY event_sec) AS pause
    FROM stacked_events
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY event_sec) AS visit
    FROM paused
)
SELECT
    user_id,
    min(event_sec) AS start_sec,
    max(event_sec) AS end_sec,
    count(*) FILTER (kind = 'rating') AS ratings,
    count(*) FILTER (kind = 'tag') AS tags,
    count(DISTINCT movie_id) AS movies
FROM numbered
GROUP BY user_id, visit
