-- The vote dump with real numbers.
SELECT
    tconst,
    CASE WHEN isfinite(TRY_CAST(average_rating AS DOUBLE))
        THEN TRY_CAST(average_rating AS DOUBLE) END AS average_rating,
    CASE WHEN regexp_full_match(num_votes, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND TRY_CAST(num_votes AS DECIMAL(38, 18)) % 1 = 0
        THEN TRY_CAST(num_votes AS BIGINT) END AS num_votes
FROM title_ratings
