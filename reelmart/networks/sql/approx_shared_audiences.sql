-- Every pair of large audiences with a Jaccard overlap of 0.3 or more.
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS users
    FROM (SELECT DISTINCT user_id, movie_id FROM movie_ratings)
    QUALIFY users >= 20
)
SELECT
    a.movie_id AS movie_a,
    b.movie_id AS movie_b,
    a.users AS users_a,
    b.users AS users_b,
    count(*) AS shared_users,
    shared_users / (a.users + b.users - shared_users) AS jaccard
FROM sized AS a
JOIN sized AS b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id, a.users, b.users
HAVING jaccard >= 0.3
