"""Skew-tolerant running totals and lagged values.

A plain window sorts each group in a single task. Here, large groups are range-partitioned into
blocks. Windows run within each block, and one-row block summaries carry the results forward.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.scaling.joins import join_lookup
from reelmart.sources.scratch import ScratchTable, materialize

BLOCK_COLUMN = "_block"
# Groups up to this row count are not worth splitting.
WHOLE_GROUP_ROWS = 50_000
# Group sizes are estimated from a sample; a group at that threshold yields about this many rows.
SAMPLED_GROUP_ROWS = 500


def split_skewed_groups(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Split any skewed groups into blocks by range-partitioning on their sort order.

    Sampling only determines the block boundaries; no rows are dropped. Block assignments are
    materialized because resampling could produce different boundaries.
    """
    rows = materialize(rows)
    fraction = min(1.0, SAMPLED_GROUP_ROWS / WHOLE_GROUP_ROWS)
    counts = rows.select(*group).sample(fraction, seed=0).groupBy(*group).count()
    hot_keys = ScratchTable(
        counts.filter(f"count > {WHOLE_GROUP_ROWS * fraction}").drop("count")
    )
    if not hot_keys.size:
        return rows
    skewed_df, regular_df = (
        join_lookup(rows, hot_keys.rows, group, how, null_safe=True)
        for how in ("semi", "anti")
    )
    partitioned_df = skewed_df.repartitionByRange(*group, *order)
    blocks = materialize(
        partitioned_df.withColumn(BLOCK_COLUMN, F.spark_partition_id())
    )
    return blocks.unionByName(regular_df, allowMissingColumns=True)


def with_running_columns(
    blocks: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals and lagged values to the output of :func:`split_skewed_groups`.

    Each ``totals`` entry is summed through the current row. Each ``previous`` entry gives its last
    non-null value before the current row. ``order`` is ascending and must be unique within a group.
    """
    totals, previous = totals or {}, previous or {}
    is_split = BLOCK_COLUMN in blocks.columns
    block_keys = [*group, BLOCK_COLUMN] if is_split else list(group)
    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    cumulative = block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding = block_window.rowsBetween(Window.unboundedPreceding, -1)
    partial_df = blocks.withColumns(
        {
            name: F.zeroifnull(F.sum(col).over(cumulative))
            for name, col in totals.items()
        }
        | {
            name: F.last(col, ignorenulls=True).over(preceding)
            for name, col in previous.items()
        }
    )
    if not is_split:
        return partial_df

    sort_key = F.struct(*order)
    block_summaries = (
        blocks.filter(f"{BLOCK_COLUMN} IS NOT NULL")
        .groupBy(block_keys)
        .agg(
            *[F.sum(col).alias(name) for name, col in totals.items()],
            *[
                F.max_by(col, F.when(col.isNotNull(), sort_key)).alias(name)
                for name, col in previous.items()
            ],
        )
    )
    prior_blocks = (
        Window.partitionBy(*group)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = block_summaries.select(
        *block_keys,
        F.lag(BLOCK_COLUMN)
        .over(Window.partitionBy(*group).orderBy(BLOCK_COLUMN))
        .alias("_follows"),
        *[F.sum(name).over(prior_blocks).alias(name) for name in totals],
        *[
            F.last(name, ignorenulls=True).over(prior_blocks).alias(name)
            for name in previous
        ],
    ).filter("_follows IS NOT NULL")
    carryover = carryover.select(
        *block_keys, F.struct(*totals, *previous).alias("_carried")
    )
    final_cols = {name: F.expr(f"{name} + nvl(_carried.{name}, 0)") for name in totals}
    final_cols |= {name: F.coalesce(name, f"_carried.{name}") for name in previous}
    joined = join_lookup(partial_df, carryover, block_keys, "left", null_safe=True)
    return joined.withColumns(final_cols).drop("_carried")


def interpolated_quantile(
    value: str, weight: str, rank: str, size: str, quantile: float
) -> Column:
    """Build an aggregate for the exact, linearly interpolated quantile of ranked values.

    Each row represents ``weight`` equal values, ``rank`` is the cumulative weight and ``size`` is
    the total weight. The result lies at the zero-based position ``quantile * (size - 1)``.
    """
    position = f"({quantile}d * ({size} - 1))"
    lower, upper = (
        f"max(if({round_fn}({position}) BETWEEN {rank} - {weight} AND {rank} - 1, {value}, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )
