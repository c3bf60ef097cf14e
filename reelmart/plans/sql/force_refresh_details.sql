-- The latest usable response, else the stored document.
SELECT
    tmdb_id,
    fetch_status,
    response_id,
    payload,
    CASE
        WHEN response_id IS NULL THEN 'kept'
        WHEN bool_or(response_id IS NULL) OVER (PARTITION BY tmdb_id) THEN 'replaced'
        ELSE 'inserted'
    END AS action
FROM (
    SELECT * FROM readable_documents
    UNION ALL BY NAME
    SELECT * FROM classify_responses WHERE fetch_status <> 'failed'
)
QUALIFY row_number() OVER (
    PARTITION BY tmdb_id ORDER BY fetched_sec DESC NULLS LAST, response_id DESC
) = 1
