-- Each month without and with the events that landed from October 2023 on.
SELECT
    month_key,
    NOT bool_and(earlier) AS rewritten,
    count(DISTINCT movie_id) FILTER (earlier) AS rows_before,
    count(DISTINCT movie_id) AS rows_after,
    count(*) FILTER (kind = 'rating' AND earlier) AS ratings_before,
    count(*) FILTER (kind = 'rating') AS ratings_after,
    count(*) FILTER (kind = 'tag' AND earlier) AS tags_before,
    count(*) FILTER (kind = 'tag') AS tags_after
FROM (SELECT *, landed_sec < epoch(DATE '2023-10-01') AS earlier FROM stacked_events)
GROUP BY month_key
