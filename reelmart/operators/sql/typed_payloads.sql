-- The typed fields of every different readable payload.
SELECT
    payload,
    payload ->> 'title' AS title,
    release_date,
    payload ->> 'original_language' AS original_language,
    CASE WHEN isfinite(TRY_CAST(popularity AS DOUBLE))
        THEN TRY_CAST(popularity AS DOUBLE) END AS popularity,
    CASE WHEN regexp_full_match(budget, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND TRY_CAST(budget AS DECIMAL(38, 18)) % 1 = 0
        THEN TRY_CAST(budget AS BIGINT) END AS budget,
    CASE WHEN regexp_full_match(revenue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND TRY_CAST(revenue AS DECIMAL(38, 18)) % 1 = 0
        THEN TRY_CAST(revenue AS BIGINT) END AS revenue,
    payload ->> 'status' AS status,
    CASE WHEN isfinite(TRY_CAST(vote_average AS DOUBLE))
        THEN TRY_CAST(vote_average AS DOUBLE) END AS vote_average,
    CASE WHEN regexp_full_match(vote_count, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND TRY_CAST(vote_count AS DECIMAL(38, 18)) % 1 = 0
        THEN TRY_CAST(vote_count AS BIGINT) END AS vote_count,
    payload ->> '$.production_companies[0].name' AS primary_company,
    payload ->> '$.production_countries[0].name' AS primary_country,
    CASE WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d')
        THEN nullif(year(TRY_CAST(release_date AS DATE)), 0) END AS detail_year
FROM (
    SELECT
        payload,
        payload ->> 'release_date' AS release_date,
        payload ->> 'popularity' AS popularity,
        payload ->> 'budget' AS budget,
        payload ->> 'revenue' AS revenue,
        payload ->> 'vote_average' AS vote_average,
        payload ->> 'vote_count' AS vote_count
    FROM (SELECT payload FROM readable_documents UNION SELECT payload FROM classify_responses)
)
