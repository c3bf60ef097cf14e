-- The stored document, else the earliest usable response.
SELECT tmdb_id, fetch_status, response_id, payload
FROM (
    SELECT * FROM readable_documents
    UNION ALL BY NAME
    SELECT * FROM classify_responses WHERE fetch_status <> 'failed'
)
QUALIFY row_number() OVER (PARTITION BY tmdb_id ORDER BY fetched_sec NULLS FIRST, response_id) = 1
