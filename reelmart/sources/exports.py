"""Sorted CSV exports at stable paths, for BI tools and analysts."""

import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.schemas import WORKING_SCHEMAS
from reelmart.sources.delimited import (
    FREE_TEXT_CSV,
    NUMERIC_CSV,
    Dialect,
    read_by_header,
)
from reelmart.sources.folders import Place
from reelmart.sources.scratch import materialize

EXPORT_ORDER = {
    "dim_movie": ["movie_key"],
    "dim_date": ["month_key"],
    "fact_movie_month": ["month_key", "movie_key"],
    "monthly_staging": ["month_start", "movie_key"],
    "movie_activity_stats": ["movie_key"],
    "tmdb_movies": ["tmdb_id"],
}
_FREE_TEXT_TABLES = ("dim_movie", "monthly_staging", "tmdb_movies")

# By default Spark trims values, escapes quotes with a backslash and quotes empty strings.
VERBATIM_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "lineSep": "\n",
}


def sort_for_export(df: DataFrame, table: str) -> DataFrame:
    """Sort monthly tables by month, then movie, and other tables by key, with nulls last."""
    return df.orderBy(*[F.asc_nulls_last(key) for key in EXPORT_ORDER[table]])


def read_untyped_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read known columns as strings from a star table exported by a prior run or another tool."""
    key_columns = EXPORT_ORDER[table]
    optional_columns = [
        name for name in WORKING_SCHEMAS[table] if name not in key_columns
    ]
    return read_by_header(
        spark, path, _get_dialect(table), key_columns, optional_columns
    )


class CsvExport:
    """A CSV export of one table in its own dedicated directory, ``<output_dir>/<table>``.

    A new export is staged in ``<output_dir>_releases`` and moved into place once complete. The
    previous export is archived there. A failure between the two moves leaves no export until the
    next write, but readers never see a mix of old and new files.
    """

    def __init__(self, spark: SparkSession, output_dir: str, table: str):
        self.spark = spark
        self.table = table
        self.place = Place(spark, output_dir) / table
        self.releases = Place(spark, f"{output_dir.rstrip('/')}_releases") / table

    def replace(self, df: DataFrame, single_file: bool = False) -> str:
        """Overwrite the export, globally sorted in file name order, and return its directory."""
        sorted_df = sort_for_export(df, self.table)
        return self.replace_as_is(sorted_df.coalesce(1) if single_file else sorted_df)

    def replace_as_is(self, df: DataFrame) -> str:
        """Overwrite the export in a single pass without sorting, and return its directory."""
        if self.place.exists() and not (self.place / "_release").exists():
            raise FileExistsError(f"{self.place.path} is not an export of this library")
        name = f"{self.releases.entry_count() + self.place.exists() + 1:08d}-{uuid.uuid4().hex[:8]}"
        staging_dir = self.releases / name
        df.write.options(**VERBATIM_CSV).csv(staging_dir.path)
        (staging_dir / "_schema").create(df.schema.toNullable().toDDL())
        (staging_dir / "_release").create(name)
        if self.place.exists():
            self.place.move_to(self.releases / (self.place / "_release").read_text())
        staging_dir.move_to(self.place)
        return self.place.path

    def folder(self) -> str:
        """Return the export directory, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.place.exists():
            raise FileNotFoundError(f"no finished export in {self.place.path}")
        return self.place.path

    def read(self) -> DataFrame:
        """Read the export using the schema it was written with."""
        options = {"header": True, "mode": "FAILFAST", **_get_dialect(self.table)}
        folder = self.folder()
        schema = (self.place / "_schema").read_text()
        return self.spark.read.schema(schema).options(**options).csv(folder)

    def read_ranked(self) -> DataFrame:
        """Read the export with ``line_rank``, a global row number across files in name order.

        Rows are assigned IDs during the scan, then offset using the row count of each file split.
        The IDs are materialized because another scan could partition the splits differently.
        """
        df = self.read()
        split_key = ["file_name", "file_block_start"]
        with_metadata_df = df.select("*", *[f"_metadata.{name}" for name in split_key])
        indexed_df = materialize(
            with_metadata_df.withColumn("position", F.monotonically_increasing_id())
        )
        splits = sorted(
            indexed_df.groupBy(split_key).agg(F.min("position"), F.count("*")).collect()
        )
        starts = accumulate((count for *_, count in splits), initial=1)
        offsets_df = self.spark.createDataFrame(
            [
                (file, block, start - min_id)
                for (file, block, min_id, _), start in zip(splits, starts)
            ],
            "file_name string, file_block_start bigint, rank_offset bigint",
        )
        return indexed_df.join(F.broadcast(offsets_df), split_key).selectExpr(
            "position + rank_offset AS line_rank", *df.columns
        )


def _get_dialect(table: str) -> Dialect:
    return FREE_TEXT_CSV if table in _FREE_TEXT_TABLES else NUMERIC_CSV
