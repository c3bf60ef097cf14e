-- Neighbour counts, and a breadth-first search from the best connected director.
WITH RECURSIVE credits AS (
    SELECT DISTINCT
        tconst,
        regexp_replace(entry, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS nconst
    FROM (SELECT tconst, unnest(string_split_regex(directors, '[,|]')) AS entry FROM title_crew)
    WHERE nconst NOT IN ('', '\N')
), colleagues AS (
    SELECT DISTINCT a.nconst, b.nconst AS colleague
    FROM credits AS a JOIN credits AS b USING (tconst)
), people AS (
    SELECT nconst, count(*) - 1 AS co_directors FROM colleagues GROUP BY nconst
), walk (nconst, distance) USING KEY (nconst) AS (
    (SELECT nconst, 0 FROM people ORDER BY co_directors DESC, nconst LIMIT 1)
    UNION ALL
    SELECT DISTINCT colleague, distance + 1
    FROM walk
    JOIN colleagues USING (nconst)
    WHERE colleague NOT IN (SELECT nconst FROM recurring.walk)
)
SELECT nconst, primary_name AS director_name, co_directors, distance
FROM people
LEFT JOIN typed_name_basics USING (nconst)
LEFT JOIN walk USING (nconst)
