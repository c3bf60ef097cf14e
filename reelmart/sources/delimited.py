"""CSV and TSV readers that resolve columns by header name.

Spark applies one file's header to every other file by position, which silently swaps columns
when their order differs. These readers use each file's own header instead.
"""

import csv
import io
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.numeric import parse_double, parse_bigint
from reelmart.scaling.joins import join_lookup
from reelmart.sources.folders import Place
from reelmart.sources.scratch import materialize

Dialect = Mapping[str, str | bool]

# One record per line, so large files can be split across tasks.
NUMERIC_CSV: Dialect = {"sep": ",", "escape": '"'}
# Quoted fields may span lines, so each file is read by a single task. Without
# charToEscapeQuoteEscaping, the parser treats NUL characters as escapes and drops them.
FREE_TEXT_CSV: Dialect = {
    **NUMERIC_CSV,
    "multiLine": True,
    "charToEscapeQuoteEscaping": '"',
}
# Quoting is disabled, so an unclosed quote cannot consume the fields that follow.
UNQUOTED_TSV: Dialect = {"sep": "\t", "quote": ""}

# Lowercase strings treated as null in numeric columns.
NUMERIC_NULL_MARKERS = ("na", "n/a", "nan", "null")
_MAX_HEADER_CHARS = 1 << 20


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read rating events. A malformed ID, timestamp or rating fails the job."""
    raw_df = read_by_header(
        spark, path, NUMERIC_CSV, ["userId", "movieId", "rating", "timestamp"]
    )
    is_null = F.expr(f"rating IS NULL OR lower(rating) IN {NUMERIC_NULL_MARKERS}")
    return _select_validated(
        raw_df,
        _required_integer("userId").alias("user_id"),
        _required_integer("movieId").alias("movie_id"),
        F.when(
            ~is_null,
            F.coalesce(parse_double("rating"), _malformed_value_error("rating")),
        ).alias("rating"),
        _required_integer("timestamp").alias("event_sec"),
    )


def read_tags_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read tag events, preserving the tag text. A malformed ID or timestamp fails the job."""
    raw_df = read_by_header(
        spark, path, FREE_TEXT_CSV, ["userId", "movieId", "tag", "timestamp"]
    )
    return _select_validated(
        raw_df,
        _required_integer("userId").alias("user_id"),
        _required_integer("movieId").alias("movie_id"),
        "tag",
        _required_integer("timestamp").alias("event_sec"),
    )


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the movie catalog. A malformed ID fails the job."""
    raw_df = read_by_header(spark, path, FREE_TEXT_CSV, ["movieId", "title", "genres"])
    return _select_validated(
        raw_df, _required_integer("movieId").alias("movie_id"), "title", "genres"
    )


def read_links_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read each movie's external IDs. Only a malformed movie ID fails the job."""
    raw_df = read_by_header(spark, path, FREE_TEXT_CSV, ["movieId", "imdbId", "tmdbId"])
    return _select_validated(
        raw_df,
        _required_integer("movieId").alias("movie_id"),
        F.expr("imdbId AS imdb_id"),
        parse_bigint("tmdbId").alias("tmdb_id"),
    )


def read_by_header(
    spark: SparkSession,
    path: str,
    dialect: Dialect,
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read the named columns from a file or directory as strings, with empty fields as null.

    Raises ``ValueError`` if a file lacks a required column. An optional column is null for files
    that lack it, and omitted if no file has it. A record whose field count differs from its header
    fails the job. Files with the same number of columns are read in a single scan.
    """
    headers_df = _read_headers(spark, path, required[0])
    header_samples = headers_df.groupBy("header").agg(F.min("file")).collect() or [
        (None, path)
    ]
    layouts = {}
    for header, file in header_samples:
        layouts[header] = next(csv.reader([header or ""], delimiter=dialect["sep"]))
        if missing := [name for name in required if name not in layouts[header]]:
            raise ValueError(f"the header of {file} lacks {', '.join(missing)}")
    names = [
        n
        for n in (*required, *optional)
        if any(n in columns for columns in layouts.values())
    ]

    def resolve_column(name: str, headers: list[str]) -> Column:
        positions = {h: layouts[h].index(name) for h in headers if name in layouts[h]}
        fields = [
            F.when(F.col("header") == h, F.col(f"field{i}"))
            for h, i in positions.items()
        ]
        return F.coalesce(*fields, F.lit(None).cast("string")).alias(name)

    dfs = []
    for num_columns in {len(columns) for columns in layouts.values()}:
        headers = [
            header for header, columns in layouts.items() if len(columns) == num_columns
        ]
        df = _records(spark, path, dialect, num_columns)
        if len(layouts) == 1:
            df = df.withColumn("header", F.lit(headers[0]))
        else:
            df = join_lookup(
                df, headers_df.filter(F.col("header").isin(headers)), "file"
            )
        error_sql = "raise_error(concat('malformed line in ', file, ': ', misfit))"
        row_check = F.expr(f"if(misfit IS NULL, true, {error_sql}) AS _fits")
        dfs.append(
            _select_validated(
                df, row_check, *[resolve_column(name, headers) for name in names]
            ).drop("_fits")
        )
    return reduce(DataFrame.union, dfs)


def _records(
    spark: SparkSession, path: str, dialect: Dialect, num_columns: int
) -> DataFrame:
    """Read each record's ``file`` and fields, setting ``misfit`` if the field count is wrong."""
    fields = [f"field{position}" for position in range(num_columns)]
    schema = ", ".join(f"{name} string" for name in (*fields, "corrupt"))
    options = {"header": True, "columnNameOfCorruptRecord": "corrupt", **dialect}
    # Reference every field: the parser only checks the field count when no columns are pruned.
    malformed_sql = (
        f"nvl2(corrupt, concat_ws(' | ', {', '.join(fields)}), NULL) AS misfit"
    )
    raw_df = spark.read.schema(schema).options(**options).csv(path)
    return raw_df.selectExpr("_metadata.file_path AS file", *fields, malformed_sql)


def _read_headers(spark: SparkSession, path: str, required_column: str) -> DataFrame:
    """Return each ``file`` with its first line as ``header``.

    When reading a directory, ``header`` is null if the line lacks ``required_column``.
    """
    if Place(spark, path).is_file():
        first_rows = spark.read.text(path).take(1)
        header = F.lit(first_rows[0].value if first_rows else "")
        return spark.sql("VALUES (0)").select(
            F.lit(path).alias("file"), header.alias("header")
        )

    # Defined as a closure so executors do not need this package installed.
    def read_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = []
            for uri in batch["file"].to_pylist():
                file_system, file = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
                stream = file_system.open_input_stream(file)
                with io.TextIOWrapper(stream, "utf-8-sig", "replace") as reader:
                    line = reader.readline(_MAX_HEADER_CHARS).rstrip("\n")
                headers.append(line if required_column in line else None)
            yield batch.append_column("header", pa.array(headers, pa.string()))

    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS file")
    )
    return materialize(
        files_df.mapInArrow(read_first_lines, "file string, header string")
    )


def _select_validated(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select and evaluate all ``columns`` for every row, so column pruning cannot skip a check."""
    return df.select(F.inline(F.array(F.struct(*columns))))


def _required_integer(name: str) -> Column:
    return F.coalesce(parse_bigint(f"`{name}`"), _malformed_value_error(name))


def _malformed_value_error(name: str) -> Column:
    return F.expr(
        f"raise_error(concat('malformed {name}: ', coalesce(`{name}`, 'empty field')))"
    )
