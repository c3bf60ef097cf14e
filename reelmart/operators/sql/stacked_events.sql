-- Every rating and tag row, with its UTC month.
SELECT *, strftime(epoch_ms(event_sec * 1000), '%Y%m')::BIGINT AS month_key
FROM (
    SELECT 'rating' AS kind, * FROM movie_ratings
    UNION ALL BY NAME
    SELECT 'tag' AS kind, * FROM movie_tags
)
