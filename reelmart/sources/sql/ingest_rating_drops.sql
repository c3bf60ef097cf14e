-- Every non-empty line after a header, checked against that header.
WITH lines AS (
    SELECT
        file_name,
        line_no,
        line,
        [regexp_replace(field, '(?s)^"(.*)"$', '\1') FOR field IN string_split(line, ',')] AS fields
    FROM (
        SELECT file_name, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
        FROM (
            SELECT
                file_name,
                string_split_regex(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS texts
            FROM rating_drops
        )
    )
), checked AS (
    SELECT
        file_name,
        body.line_no,
        body.fields[list_position(head.fields, 'userId')] AS user_text,
        body.fields[list_position(head.fields, 'movieId')] AS movie_text,
        body.fields[list_position(head.fields, 'rating')] AS rating_text,
        body.fields[list_position(head.fields, 'timestamp')] AS time_text,
        CASE
            WHEN NOT list_has_all(head.fields, ['userId', 'movieId', 'rating', 'timestamp'])
                THEN 'bad_header'
            WHEN len(body.fields) <> len(head.fields) THEN 'bad_width'
            WHEN regexp_full_match(
                concat_ws(',', user_text, movie_text, time_text, rating_text),
                '(-?\d{1,18},){3}(-?\d+(\.\d+)?)?'
            ) THEN 'ok'
            ELSE 'bad_value'
        END AS verdict
    FROM lines AS body
    JOIN lines AS head USING (file_name)
    WHERE head.line_no = 1 AND body.line_no > 1 AND body.line <> ''
)
SELECT
    file_name,
    line_no,
    verdict,
    CASE WHEN verdict = 'ok' THEN TRY_CAST(user_text AS BIGINT) END AS user_id,
    CASE WHEN verdict = 'ok' THEN TRY_CAST(movie_text AS BIGINT) END AS movie_id,
    CASE WHEN verdict = 'ok' THEN TRY_CAST(rating_text AS DOUBLE) END AS rating,
    CASE WHEN verdict = 'ok' THEN TRY_CAST(time_text AS BIGINT) END AS event_sec
FROM checked
