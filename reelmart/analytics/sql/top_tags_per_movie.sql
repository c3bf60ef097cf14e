-- Each movie's five tags with the most users.
SELECT
    movie_id,
    (row_number() OVER (PARTITION BY movie_id ORDER BY users DESC, first_sec, tag))::INT AS place,
    tag, users, first_sec,
    users / taggers AS user_share
FROM (
    SELECT movie_id, tag, count(DISTINCT user_id) AS users, min(event_sec) AS first_sec
    FROM cleaned_tags
    GROUP BY ALL
)
JOIN (SELECT movie_id, count(DISTINCT user_id) AS taggers FROM cleaned_tags GROUP BY ALL)
    USING (movie_id)
QUALIFY place <= 5
