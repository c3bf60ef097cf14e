-- Liked pairs, and liked triples built from the frequent pairs.
WITH likes AS (
    SELECT
        user_id,
        movie_id,
        count(DISTINCT user_id) OVER () AS users,
        count(*) OVER (PARTITION BY movie_id) / users AS chance
    FROM current_ratings
    WHERE rating >= 4
), liked_pairs AS (
    SELECT
        user_id, users, a.movie_id AS movie_a, b.movie_id AS movie_b,
        a.chance * b.chance AS chance, b.chance AS second_chance
    FROM likes AS a
    JOIN likes AS b USING (user_id, users)
    WHERE a.movie_id < b.movie_id
    QUALIFY count(*) OVER (PARTITION BY movie_a, movie_b) >= 5
), liked_sets AS (
    SELECT users, movie_a, movie_b, NULL AS movie_c, chance FROM liked_pairs
    UNION ALL
    SELECT p.users, p.movie_a, p.movie_b, q.movie_b, p.chance * q.second_chance
    FROM liked_pairs AS p
    JOIN liked_pairs AS q ON q.user_id = p.user_id AND q.movie_a = p.movie_b
)
SELECT
    movie_a, movie_b, movie_c,
    count(*) AS fans,
    fans / users AS support,
    support / min(chance) AS lift
FROM liked_sets
GROUP BY movie_a, movie_b, movie_c, users
HAVING fans >= 5 AND fans * 10000 >= users
