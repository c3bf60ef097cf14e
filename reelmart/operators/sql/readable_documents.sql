-- The saved files that hold a JSON object.
SELECT tmdb_id, coalesce(payload ->> 'fetch_status', 'ok') AS fetch_status, payload
FROM (
    SELECT tmdb_id, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS payload
    FROM detail_documents
)
WHERE payload IS NOT NULL
