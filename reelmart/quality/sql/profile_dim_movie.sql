-- Nulls, distinct values and extremes of each published column.
WITH padded AS (
    SELECT true AS counted, * FROM finalize_star
    UNION ALL BY NAME
    SELECT false AS counted
), cells AS (
    SELECT counted, column_name, cell.text, cell.is_text
    FROM (
        SELECT
            counted,
            {
                'text': COLUMNS(* EXCLUDE (counted))::VARCHAR,
                'is_text': typeof(COLUMNS(* EXCLUDE (counted))) = 'VARCHAR'
            }
        FROM padded
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (counted))))
)
SELECT
    column_name,
    count(*) FILTER (counted) AS total_rows,
    count(*) FILTER (counted AND text IS NULL) AS null_rows,
    count(DISTINCT text) AS distinct_values,
    min(TRY_CAST(text AS DOUBLE)) FILTER (NOT is_text) AS min_value,
    max(TRY_CAST(text AS DOUBLE)) FILTER (NOT is_text) AS max_value,
    max(length(text)) FILTER (is_text) AS max_length
FROM cells
GROUP BY column_name
