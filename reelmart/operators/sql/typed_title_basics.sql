-- The title dump with real numbers and real nulls.
SELECT
    tconst,
    nullif(nullif(title_type, '\N'), '') AS title_type,
    nullif(nullif(primary_title, '\N'), '') AS primary_title,
    nullif(nullif(original_title, '\N'), '') AS original_title,
    CASE WHEN regexp_full_match(is_adult, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND TRY_CAST(is_adult AS DECIMAL(38, 18)) % 1 = 0
        THEN TRY_CAST(is_adult AS BIGINT) END AS is_adult,
    CASE WHEN regexp_full_match(start_year, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND TRY_CAST(start_year AS DECIMAL(38, 18)) % 1 = 0
        THEN TRY_CAST(start_year AS BIGINT) END AS start_year,
    CASE WHEN regexp_full_match(runtime_minutes, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND TRY_CAST(runtime_minutes AS DECIMAL(38, 18)) % 1 = 0
        THEN TRY_CAST(runtime_minutes AS BIGINT) END AS runtime_minutes,
    nullif(nullif(genres, '\N'), '') AS genres
FROM title_basics
