-- Runs of consecutive usable responses with equal status, budget and revenue.
WITH compared AS (
    SELECT
        *,
        [fetch_status, status, budget::VARCHAR, revenue::VARCHAR] AS state,
        state IS DISTINCT FROM lag(state) OVER calls AS changed
    FROM classify_responses
    LEFT JOIN typed_payloads USING (payload)
    WHERE fetch_status <> 'failed'
    WINDOW calls AS (PARTITION BY tmdb_id ORDER BY fetched_sec, response_id)
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER calls AS version_no
    FROM compared
    WINDOW calls AS (PARTITION BY tmdb_id ORDER BY fetched_sec, response_id)
)
SELECT
    tmdb_id, version_no, fetch_status, status AS release_status, budget, revenue,
    count(*) AS responses,
    min(fetched_sec) AS valid_from_sec,
    lead(min(fetched_sec)) OVER (PARTITION BY tmdb_id ORDER BY version_no) AS valid_to_sec
FROM numbered
GROUP BY tmdb_id, version_no, fetch_status, status, budget, revenue
