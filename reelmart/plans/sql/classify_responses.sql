-- Each call once, with its outcome.
SELECT DISTINCT
    response_id,
    tmdb_id,
    fetched_sec,
    http_status,
    CASE
        WHEN http_status = 404 THEN 'not_found'
        WHEN http_status BETWEEN 200 AND 399 AND try(json_type(body)) = 'OBJECT' THEN 'ok'
        ELSE 'failed'
    END AS fetch_status,
    CASE WHEN fetch_status = 'ok' THEN body END AS payload
FROM detail_responses
