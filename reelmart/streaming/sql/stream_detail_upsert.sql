-- The fields of each id's latest usable response.
SELECT
    tmdb_id, response_id, fetched_sec, fetch_status,
    title, popularity, revenue, vote_average, vote_count
FROM classify_responses
LEFT JOIN typed_payloads USING (payload)
WHERE fetch_status <> 'failed'
QUALIFY row_number() OVER (PARTITION BY tmdb_id ORDER BY fetched_sec DESC, response_id DESC) = 1
