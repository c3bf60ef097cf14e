"""Run NumPy code inside Spark tasks on chunks of bounded size.

Per-row overhead would dominate operators that shuffle a record for every word. They pack
fixed-width records into binary values instead, with one row per chunk and destination group.
"""

import os
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import reelmart
from reelmart.llm.core.arrays import run_start_mask, slices_by_size
from reelmart.llm.core.words import to_binary_array
from reelmart.session import temporary_session_defaults

# Bytes of text a task processes at a time. Intermediate arrays use about 20 times as much memory.
CHUNK_BYTES = 2 << 20
LARGE_CHUNK_BYTES = 8 << 20
PACKED_RECORDS_SCHEMA = "group int, records binary"
# A shuffle creates one block per mapper-reducer pair, so groups share tasks above this limit.
MAX_RECEIVING_TASKS = 20_000

Columns = Mapping[str, Any]


def make_chunked_udf(
    spark: SparkSession,
    work: Callable[..., Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a ``schema`` struct. Its first input must be a text column.

    ``work`` receives a chunk of each input column and returns one value per row for each field.
    """
    arrow_schema = _prepare_arrow_execution(spark, schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(
                work(*(column[chunk] for column in columns)), arrow_schema
            ).to_struct_array()
            for chunk in _chunk_slices(columns[0], chunk_bytes)
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic so that filtering on one field does not evaluate it twice.
    return F.arrow_udf(process_batch, StructType.fromDDL(schema)).asNondeterministic()


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition's Arrow batches. It must yield name-to-column mappings."""
    arrow_schema = _prepare_arrow_execution(rows.sparkSession, schema)
    return rows.mapInArrow(
        lambda batches: (_to_record_batch(out, arrow_schema) for out in work(batches)),
        schema,
    )


def map_rows(
    rows: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``work`` to each partition, with input and output rows as tuples."""
    names = StructType.fromDDL(schema).names

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffer_bytes = [], 0
        for row in work(_iter_tuples(batches)):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row))
            if buffer_bytes >= CHUNK_BYTES:
                yield dict(zip(names, zip(*buffer)))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield dict(zip(names, zip(*buffer)))

    return map_partitions(rows, process_partition, schema)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` in their ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in _chunk_slices(batch["text"], chunk_bytes)
    )


def map_chunks(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``work`` to each chunk from :func:`iter_text_chunks`."""
    return map_partitions(
        rows, lambda batches: map(work, iter_text_chunks(batches, chunk_bytes)), schema
    )


def pack_records(records: np.ndarray, group_ids: np.ndarray) -> Columns:
    """Pack records into :data:`PACKED_RECORDS_SCHEMA` rows, one per non-empty group."""
    group_ids = group_ids.astype(np.min_scalar_type(group_ids.max(initial=0)))
    order = np.argsort(group_ids, kind="stable")
    group_ids = group_ids[order]
    group_starts = np.flatnonzero(run_start_mask(group_ids))
    offsets = np.append(group_starts, len(order)) * records.itemsize
    payloads = to_binary_array(records.take(order).view(np.uint8), offsets)
    return {"group": group_ids[group_starts], "records": payloads}


def repartition_by_group(
    rows: DataFrame, group_column: str, num_groups: int
) -> DataFrame:
    """Repartition by zero-based group id so that each group is contiguous within one partition.

    Groups that share a partition are separated by Spark's sort, which can spill to disk.
    """
    num_partitions = min(num_groups, MAX_RECEIVING_TASKS)
    partitioned = rows.repartitionById(
        num_partitions, F.col(group_column) % num_partitions
    )
    return (
        partitioned.sortWithinPartitions(group_column)
        if num_partitions < num_groups
        else partitioned
    )


def map_groups(
    packed_rows: DataFrame,
    num_groups: int,
    record_dtype: np.dtype,
    work: Callable[[np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Shuffle :func:`pack_records` output and call ``work`` once per group with all its records.

    The caller must ensure that every group fits in the memory of one task.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, group_rows in groupby(_iter_tuples(batches), itemgetter(0)):
            buffer = bytearray()
            for _, records in group_rows:
                buffer += records
            yield work(np.frombuffer(buffer, record_dtype))

    return map_partitions(
        repartition_by_group(packed_rows, "group", num_groups),
        process_partition,
        schema,
    )


def compute_num_tasks(spark: SparkSession, amount: int, per_task: int) -> int:
    """Return the task count needed to stay within ``per_task``, with at least one task per core."""
    return max(-(-amount // per_task), spark.sparkContext.defaultParallelism)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each action deletes its shuffle files on completion."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    return temporary_session_defaults(spark, cleanup_conf)


def _prepare_arrow_execution(spark: SparkSession, schema: str) -> pa.Schema:
    """Configure the session for Python tasks and convert their DDL result schema to Arrow.

    Sets an Arrow batch size limit unless one is configured. It stays set for the session because
    Spark reads it only when a plan runs. In local mode, adds the package to the workers' PYTHONPATH.
    """
    batch_limit_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(batch_limit_key, None) is None:
        spark.conf.set(batch_limit_key, LARGE_CHUNK_BYTES * 7 // 8)
    sc = spark.sparkContext
    source_root = str(Path(reelmart.__file__).parents[1])
    search_path = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and source_root not in search_path:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*search_path, source_root])
        )
    return to_arrow_schema(StructType.fromDDL(schema))


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    # NumPy cannot reuse memory retained by Arrow's pool, so release it or their peaks would add up.
    pa.default_memory_pool().release_unused()
    return pa.record_batch(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )
