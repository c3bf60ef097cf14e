-- Every unlinked movie compared with the films of about its year and length.
WITH unlinked AS (
    SELECT
        movie_id,
        release_year,
        regexp_replace(lower(nullif(rtrim(title[:-7]), '\N')), '[^\pL\p{Nd}]', '', 'g') AS a
    FROM described_movies
    WHERE release_year IS NOT NULL
        AND movie_id NOT IN (SELECT movie_id FROM numeric_links WHERE imdbId IS NOT NULL)
), films AS (
    SELECT tconst, start_year, regexp_replace(lower(primary_title), '[^\pL\p{Nd}]', '', 'g') AS b
    FROM typed_title_basics
    WHERE title_type = 'movie'
), near AS (
    SELECT movie_id, tconst, (a <> b)::INT AS edits, abs(start_year - release_year)::INT AS year_gap
    FROM unlinked
    JOIN films ON start_year BETWEEN release_year - 1 AND release_year + 1
        AND abs(length(a) - length(b)) <= 1
    WHERE a <> '' AND b <> '' AND list_bool_or([
        a[:i] = b[:i]
            AND (a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:] OR a[i + 2:] = b[i + 1:])
        FOR i IN range(length(a) + 1)
    ])
)
SELECT movie_id, count(tconst) OVER (PARTITION BY movie_id) AS candidates, tconst, edits, year_gap
FROM unlinked
LEFT JOIN near USING (movie_id)
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY edits, year_gap, tconst) = 1
