-- Each tag with the opinions that stood at its time.
SELECT
    t.*,
    own.rating AS own_rating,
    own.event_sec AS own_rating_sec,
    coalesce(crowd.votes, 0) AS crowd_ratings,
    crowd.stars / crowd.votes AS crowd_mean
FROM (SELECT DISTINCT user_id, movie_id, tag, event_sec FROM movie_tags) AS t
ASOF LEFT JOIN (
    SELECT user_id, movie_id, event_sec, max(rating) AS rating FROM rating_versions GROUP BY ALL
) AS own ON own.user_id = t.user_id AND own.movie_id = t.movie_id AND own.event_sec <= t.event_sec
ASOF LEFT JOIN (
    SELECT movie_id, event_sec, count(*) OVER so_far AS votes, sum(rating) OVER so_far AS stars
    FROM rating_versions
    WINDOW so_far AS (PARTITION BY movie_id ORDER BY event_sec)
) AS crowd ON crowd.movie_id = t.movie_id AND crowd.event_sec <= t.event_sec
