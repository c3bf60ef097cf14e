-- Each title's first director.
SELECT imdb_tconst, director_ids, primary_name AS director_name
FROM (
    SELECT
        tconst AS imdb_tconst,
        split_part(directors, CASE WHEN contains(directors, ',') THEN ',' ELSE '|' END, 1) AS head,
        CASE WHEN regexp_matches(directors, '[^\s\v\x85\pZ]')
            THEN regexp_replace(head, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        END AS director_ids
    FROM typed_title_crew
)
LEFT JOIN typed_name_basics ON nconst = director_ids
