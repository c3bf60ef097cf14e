"""Helpers for building small test inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from reelmart.plain_sql import build_standalone_sql
from reelmart.schemas import RAW_SCHEMAS
from reelmart.session import get_or_create_session

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
}


def get_local_session() -> SparkSession:
    """Return a small local session, set far from UTC to expose time zone dependencies."""
    spark = get_or_create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            # Hadoop forks a process per file on local disk, so skip .crc and _SUCCESS files.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            # With the default page size, each task zeroes many MB to sort or count a few rows.
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def to_epoch(moment: str) -> int:
    """Convert an ISO date or timestamp, interpreted as UTC, to epoch seconds."""
    return int(datetime.fromisoformat(moment).replace(tzinfo=UTC).timestamp())


def make_arrow_table(schema: Mapping[str, str], rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from rows using the given schema."""
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame; ``schema`` is a raw table name or a string such as ``a int, b int``."""
    columns = RAW_SCHEMAS.get(schema) or dict(
        field.split() for field in schema.split(",")
    )
    return spark.createDataFrame(make_arrow_table(columns, rows))


def write_inputs(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all raw tables as Parquet and return the directory. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_row_sort_key)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


@cache
def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    """Run one of the library's standalone SQL queries and cache the result."""
    return run_sql(build_standalone_sql(name), data_dir).to_pandas()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and with float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(collect_rows(actual), collect_rows(expected)):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), (actual_row, expected_row)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_write_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block, from any thread."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", record_plan):
        yield plans


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("<")[0]) for field in table.schema]


def _row_sort_key(row: tuple) -> list[tuple]:
    return [(v is None, round(v, 7) if isinstance(v, float) else v) for v in row]


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
