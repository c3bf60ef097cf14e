"""Ingestion of detail service documents, stored as one ``<id>.json`` file per ID."""

import os
from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.documents import is_json_object, extract_json_fields
from reelmart.sources import mounted_files
from reelmart.sources.folders import Place
from reelmart.sources.stored import StoredTable

# By default Spark launches a task for every few dozen files, which costs more than reading them.
FILES_PER_TASK = 2_000

_FILE_ID_SQL = (
    r"try_cast(regexp_extract(path, r'/(-?\d+)\.json\z') AS bigint) AS file_id"
)

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(mounted_files)


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``<id>.json`` file as ``file_id`` and text ``payload``, ignoring other files."""
    uri = urlsplit(Place(spark, folder).uri())
    if uri.scheme == "file" and os.path.isdir(path := unquote(uri.path)):
        files_df = _read_mounted(spark, path)
    else:
        files_df = _read_from_store(spark, folder)
    return files_df.filter("file_id IS NOT NULL")


def _read_mounted(spark: SparkSession, folder: str) -> DataFrame:
    """Read a mounted directory by streaming its file paths to the reader tasks.

    Spark's built-in reader first fetches every file status sequentially and keeps all in memory.
    """
    list_files = partial(mounted_files.list_bundles, folder=folder, suffix=".json")
    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_files, "paths array<string>")
        .repartition(2 * spark.sparkContext.defaultParallelism)
        .mapInArrow(mounted_files.read_bundles, "path string, content binary")
        .selectExpr(_FILE_ID_SQL, "string(content) AS payload")
    )


def _read_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read files from a path or glob on any configured Hadoop-compatible file system."""
    raw_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    )
    input_files = raw_df._jdf.inputFiles()
    num_tasks = max(
        spark.sparkContext.defaultParallelism, len(input_files) // FILES_PER_TASK
    )
    files_df = raw_df.coalesce(num_tasks).selectExpr(
        _FILE_ID_SQL, "string(content) AS payload"
    )
    # Spark lists empty files but does not scan them. Recover them by converting the listing to a
    # DataFrame in the JVM and anti-joining it with the scanned names, which opens no files.
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    paths = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        input_files
    )
    paths_ds = spark._jsparkSession.createDataset(paths, string_encoder)
    listed_df = DataFrame(paths_ds.toDF(), spark).toDF("path").selectExpr(_FILE_ID_SQL)
    empty_files_df = listed_df.join(files_df, "file_id", "anti").withColumn(
        "payload", F.lit("")
    )
    return files_df.unionByName(empty_files_df)


def describe_document_files(files_df: DataFrame) -> DataFrame:
    """Flag files that hold a JSON object as ``readable`` and extract their ID and fetch status."""
    df = files_df.withColumn("readable", is_json_object("payload"))
    parsed_df = df.select(
        "*", extract_json_fields("payload", fetch_status="string", tmdb_id="variant")
    )
    return parsed_df.selectExpr(
        "file_id",
        """if(readable AND schema_of_variant(tmdb_id) = 'BIGINT',
              bigint(tmdb_id), file_id) AS tmdb_id""",
        "if(readable, coalesce(fetch_status, 'ok'), NULL) AS fetch_status",
        "readable",
        "payload",
    )


def land_document_files(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Read each file once, write the readable ones to a table, and return the full inventory."""
    parsed_df = describe_document_files(read_document_files(spark, folder))
    inventory = StoredTable(spark, f"{output_dir}/document_files")
    inventory.replace(parsed_df.hint("rebalance"))
    df = inventory.read()
    StoredTable(spark, f"{output_dir}/documents").replace(
        df.filter("readable").drop("readable")
    )
    return df
