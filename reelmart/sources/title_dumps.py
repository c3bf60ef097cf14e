"""Ingestion of the external title catalog's four gzipped TSV dumps."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.numeric import safe_cast
from reelmart.functions.text import clean_dump_value
from reelmart.scaling.concurrent import run_concurrently
from reelmart.schemas import RAW_SCHEMAS
from reelmart.sources.delimited import UNQUOTED_TSV, read_by_header
from reelmart.sources.stored import StoredTable

DUMP_NAMES = ("title_basics", "title_ratings", "title_crew", "name_basics")

NUMERIC_COLUMN_TYPES = {
    "is_adult": "bigint",
    "start_year": "bigint",
    "runtime_minutes": "bigint",
    "average_rating": "double",
    "num_votes": "bigint",
}


def to_header_name(column: str) -> str:
    """Convert a column name to its camelCase dump header, e.g. ``title_type`` to ``titleType``."""
    head, *rest = column.split("_")
    return head + "".join(word.title() for word in rest)


def read_dump(spark: SparkSession, path: str, dump: str) -> DataFrame:
    """Read one of :data:`DUMP_NAMES` with all columns as strings."""
    columns = list(RAW_SCHEMAS[dump])
    headers = [to_header_name(column) for column in columns]
    return read_by_header(spark, path, UNQUOTED_TSV, headers).toDF(*columns)


def cast_dump_columns(raw_df: DataFrame) -> DataFrame:
    """Cast a dump's numeric columns and convert null placeholders to nulls."""
    return raw_df.withColumns(
        {
            name: (
                safe_cast(name, NUMERIC_COLUMN_TYPES[name])
                if name in NUMERIC_COLUMN_TYPES
                else clean_dump_value(name)
            )
            for name, data_type in raw_df.dtypes
            if data_type == "string" and name not in ("tconst", "nconst")
        }
    )


def ingest_dumps(
    spark: SparkSession, paths: Mapping[str, str], output_dir: str
) -> dict[str, DataFrame]:
    """Load each dump in ``paths`` into a typed table, overwriting the previous version."""

    def ingest_dump(dump: str) -> DataFrame:
        # Gzip files are not splittable, so rebalance the rows before processing them.
        raw_df = read_dump(spark, paths[dump], dump).hint("rebalance")
        table = StoredTable(spark, f"{output_dir}/{dump}")
        table.replace(cast_dump_columns(raw_df))
        return table.read()

    return run_concurrently(
        spark, **{dump: partial(ingest_dump, dump) for dump in paths}
    )
