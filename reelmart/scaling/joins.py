"""Lookup joins that stay eligible for Spark's skew join optimization."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this row count, a table with a few numeric columns stays under about 100 MB in memory.
MAX_BROADCAST_ROWS = 2_000_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a lookup table with few rows per key.

    Spark broadcasts the lookup if its runtime size allows. Otherwise, adaptive query execution
    splits skewed partitions, but only if neither shuffle is shared with an adjacent aggregation or
    join on the same key. An extra condition on a hash of the key, seeded for this join, prevents
    that sharing. With ``null_safe``, null keys match each other.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    conditions = [f"{key} {equality_op} {alias}" for key, alias in aliases.items()]
    seed = zlib.crc32(" ".join([how, *rows.columns, *lookup.columns]).encode())
    conditions.append(
        " = ".join(f"hash({seed}, {', '.join(s)})" for s in (keys, aliases.values()))
    )
    renamed = lookup.toDF(*[aliases.get(name, name) for name in lookup.columns])
    return rows.join(renamed, F.expr(" AND ".join(conditions)), how).drop(
        *aliases.values()
    )


def join_sized_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    row_count: int,
    on: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`join_lookup`, for a narrow numeric lookup with a known row count.

    If the row count and session config allow it, the lookup is broadcast explicitly. This avoids
    the shuffle of ``rows`` that Spark would start before it has runtime statistics for the lookup.
    """
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if row_count <= MAX_BROADCAST_ROWS and not threshold.startswith("-"):
        return rows.join(F.broadcast(lookup), on, how)
    return join_lookup(rows, lookup, on, how)
