-- Where each month's raw rows end up.
SELECT
    kind,
    month_key,
    count(*) AS raw_rows,
    count(*) FILTER (kept) AS exported_rows,
    count(*) FILTER (listed AND NOT kept) AS pruned_rows,
    count(*) FILTER (NOT listed) AS unknown_rows,
    exported_rows / raw_rows AS exported_share
FROM (
    SELECT
        *,
        movie_id IN (SELECT movie_key FROM kept_movie_keys) AS kept,
        movie_id IN (SELECT movie_id FROM movies) AS listed
    FROM stacked_events
)
GROUP BY kind, month_key
