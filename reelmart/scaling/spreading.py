"""Repartitioning with a partition count that scales with the input size.

Spark coalesces shuffle partitions by compressed size. Narrow numeric rows take twenty times that
space in a sort or hash table, so the coalesced tasks would need gigabytes of memory. An explicit
partition count prevents coalescing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.scaling.joins import MAX_BROADCAST_ROWS, join_lookup
from reelmart.sources.scratch import ScratchTable

# About 600,000 ratings in Parquet.
INPUT_BYTES_PER_TASK = 4 << 20
# Hot key threshold: a key with more rows than this would make its task a straggler.
POPULAR_FROM_ROWS = 200_000
# Hot keys are detected from a sample; a key at that threshold yields about this many rows.
HOT_KEY_SAMPLE_ROWS = 100

_UNKNOWN_SIZE = (1 << 63) - 1


def repartition_by_key(
    rows: DataFrame,
    *key: str | Column,
    growth: float = 1,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Repartition ``rows`` into small partitions that aggregations and windows by ``key`` reuse.

    All rows for a key go to one task, so avoid skewed keys, such as the movie ID of ratings.
    ``growth`` is the number of rows produced per input row. Streams are returned unchanged.
    If ``rows`` scans an input twice, pass that input as ``sized_by`` so it is counted only once.
    """
    if rows.isStreaming:
        return rows
    min_partitions = rows.sparkSession.sparkContext.defaultParallelism
    input_bytes = _estimate_input_bytes(rows if sized_by is None else sized_by)
    num_partitions = int(input_bytes * growth / INPUT_BYTES_PER_TASK)
    return rows.repartition(max(min_partitions, num_partitions), *key)


def join_copartitioned(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join tables co-partitioned by :func:`repartition_by_key`; ``lookup`` has one row per ``key``.

    Each task holds only its own lookup partition in memory and streams ``rows`` in their order.
    """
    return rows.join(lookup.hint("shuffle_hash"), key, how)


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows that are safe for :func:`repartition_by_key`, and the hot-key rows or None.

    Sampling only classifies the keys; every row is in exactly one output. The hot keys are
    materialized because resampling could select different ones. There are few, so they are broadcast
    regardless of the session threshold: a shuffle join would sort all of a key's rows in one task.
    """
    fraction = min(1.0, HOT_KEY_SAMPLE_ROWS / POPULAR_FROM_ROWS)
    counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_keys = ScratchTable(
        counts.filter(f"count > {POPULAR_FROM_ROWS * fraction}").drop("count")
    )
    if not hot_keys.size:
        return rows, None
    keys_df = (
        F.broadcast(hot_keys.rows)
        if hot_keys.size <= MAX_BROADCAST_ROWS
        else hot_keys.rows
    )
    regular_df, skewed_df = (
        join_lookup(rows, keys_df, key, how, null_safe=True) for how in ("anti", "semi")
    )
    return regular_df, skewed_df


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the tables ``rows`` reads from plan statistics, without a job."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)
