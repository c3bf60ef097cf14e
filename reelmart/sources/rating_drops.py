"""Validation and ingestion of third-party rating CSV drops, each supplied as one row of text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.scaling.concurrent import run_concurrently
from reelmart.sources.stored import StoredTable

_INTEGER_PATTERN = r"-?\d{1,18}"
_OPTIONAL_DECIMAL_PATTERN = r"(-?\d++(\.\d++)?)?"

# Maps each output column to its CSV header name, data type and validation regex.
COLUMNS = {
    "user_id": ("userId", "bigint", _INTEGER_PATTERN),
    "movie_id": ("movieId", "bigint", _INTEGER_PATTERN),
    "rating": ("rating", "double", _OPTIONAL_DECIMAL_PATTERN),
    "event_sec": ("timestamp", "bigint", _INTEGER_PATTERN),
}


def validate_lines(drops_df: DataFrame) -> DataFrame:
    """Validate each non-empty data line, returning its ``verdict`` and, if ``ok``, typed values.

    The verdict is the first failed check, in order: ``bad_header``, ``bad_width``, ``bad_value``.
    """
    files_df = drops_df.selectExpr(
        "file_name",
        r"split(regexp_replace(file_text, r'\A\x{FEFF}', ''), r'\r?\n') AS lines",
    ).withColumn(
        "header",
        F.expr(f"transform(split(lines[0], ','), name -> {_unquote_sql('name')})"),
    )
    position_exprs = [
        f"int(array_position(header, '{name}')) - 1 AS {column}_at"
        for column, (name, _, _) in COLUMNS.items()
    ]
    lines_df = (
        files_df.selectExpr(
            "file_name", "lines", "size(header) AS width", *position_exprs
        )
        .selectExpr("*", "posexplode(lines) AS (line_index, line)")
        .drop("lines")
        .filter("line_index > 0 AND line != ''")
        # File sizes are heavily skewed, so rebalance lines across partitions before parsing.
        .hint("rebalance")
        .withColumn("fields", F.split("line", ","))
        .withColumns(
            {name: F.expr(_unquote_sql(f"get(fields, {name}_at)")) for name in COLUMNS}
        )
    )
    values_valid = " AND ".join(
        rf"{name} RLIKE r'\A{pattern}\z'" for name, (_, _, pattern) in COLUMNS.items()
    )
    header_valid = " AND ".join(f"{name}_at >= 0" for name in COLUMNS)
    verdict_sql = f"""CASE WHEN NOT ({header_valid}) THEN 'bad_header'
                       WHEN size(fields) != width THEN 'bad_width'
                       WHEN {values_valid} THEN 'ok' ELSE 'bad_value' END"""
    cast_exprs = [
        f"if(verdict = 'ok' AND {name} != '', cast({name} AS {data_type}), NULL) AS {name}"
        for name, (_, data_type, _) in COLUMNS.items()
    ]
    return lines_df.withColumn("verdict", F.expr(verdict_sql)).selectExpr(
        "file_name", "line_index + 1L AS line_no", "verdict", *cast_exprs, "line"
    )


def ingest_drops(drops_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the accepted and quarantine tables; return their union without the raw text."""
    spark = drops_df.sparkSession
    accepted = StoredTable(spark, f"{output_dir}/accepted_ratings")
    quarantine = StoredTable(spark, f"{output_dir}/rejected_lines")
    lines_df = validate_lines(drops_df).persist()
    try:
        run_concurrently(
            spark,
            accept=lambda: accepted.replace(
                lines_df.filter("verdict = 'ok'").drop("verdict", "line")
            ),
            reject=lambda: quarantine.replace(
                lines_df.filter("verdict != 'ok'").drop(*COLUMNS)
            ),
        )
    finally:
        lines_df.unpersist()
    valid_df = accepted.read().selectExpr(
        "file_name", "line_no", "'ok' AS verdict", *COLUMNS
    )
    return valid_df.unionByName(
        quarantine.read().drop("line"), allowMissingColumns=True
    )


def _unquote_sql(field: str) -> str:
    return f"""if({field} LIKE '"%"', substring({field}, 2, length({field}) - 2), {field})"""
