-- The distinct events with at least one fault.
SELECT *
FROM (
    SELECT
        kind, user_id, movie_id, event_sec, rating, tag,
        count(*) AS deliveries,
        movie_id NOT IN (SELECT movie_id FROM movies) AS unknown_movie,
        CASE WHEN kind = 'rating' THEN rating IS NULL
            ELSE NOT regexp_matches(coalesce(tag, ''), '[^\s\v\x85\pZ]') END AS missing_value,
        coalesce(rating < 0.5 OR rating > 5, false) AS off_scale,
        event_sec > min(landed_sec) AS future_stamp
    FROM stacked_events
    GROUP BY kind, user_id, movie_id, event_sec, rating, tag
)
WHERE unknown_movie OR missing_value OR off_scale OR future_stamp
