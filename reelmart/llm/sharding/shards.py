"""Assign documents to shards of similar byte size while minimizing cross-shard links.

Identical texts form one graph node and move together. Nodes start from a balanced assignment, then
balanced label propagation co-locates them with their neighbours. No Python runs on the executors.
"""

import heapq
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.core.documents import (
    IDENTITY_COLUMNS,
    identity,
    unwrap_rows,
    wrap_rows,
)
from reelmart.llm.sharding.propagation import propagate_labels
from reelmart.scaling.joins import join_lookup
from reelmart.scaling.running import split_skewed_groups, with_running_columns
from reelmart.sources.scratch import ScratchTable, materialize

BLOCKS_PER_SHARD = 256
_SLOT_ORDER = ["text_hash", "id_order"]


@dataclass(frozen=True)
class ShardingConfig:
    """Shard count, allowed relative deviation from the mean shard size, and convergence threshold.

    Quotas are computed on the driver from sums per shard pair, which scales to a few hundred shards.
    """

    shards: int = 8
    slack: float = 0.01
    min_gain: float = 0.05


def build_shared_line_links(docs: DataFrame, min_line_bytes: int = 100) -> DataFrame:
    """Link each document to the first one containing each of its long lines, weighted by line bytes."""
    lines = materialize(
        docs.selectExpr("doc_id", r"explode(array_distinct(split(text, '\n'))) AS line")
        .selectExpr("doc_id", "xxhash64(line) AS line", "octet_length(line) AS weight")
        .filter(f"weight >= {min_line_bytes:d}")
    )
    first_docs = lines.groupBy("line").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("n")
    )
    return join_lookup(lines, first_docs.filter("n > 1"), "line").select(
        "doc_id", "other_id", "weight"
    )


def plan_shards(
    docs: DataFrame,
    links: DataFrame | None = None,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return each row without its text, adding ``size``, ``shard`` and a 0-based per-shard ``slot``.

    ``size`` is the text's UTF-8 byte length plus one. ``links`` (``doc_id``, ``other_id``,
    ``weight``) defaults to :func:`build_shared_line_links`; links with a null or unknown id or
    without a positive weight are ignored. Identical texts are co-located unless that would
    unbalance the shards, and duplicate rows always are. Shard sizes differ by at most twice the
    slack, or by roughly the size of the largest document.
    """
    group_cols = ["shard"]
    order_cols = [*_SLOT_ORDER, "serial"]
    blocks = split_skewed_groups(
        _assign_shards(docs, links, sharding), group_cols, order_cols
    )
    numbered = with_running_columns(blocks, group_cols, order_cols, {"n": F.lit(1)})
    return unwrap_rows(
        numbered, size=F.col("size"), shard=F.col("shard"), slot=F.col("n") - 1
    )


def write_shards(
    docs: DataFrame,
    path: str,
    links: DataFrame | None = None,
    sharding: ShardingConfig = ShardingConfig(),
) -> None:
    """Write the rows to a new Parquet table, partitioned by ``shard`` and sorted in slot order."""
    assignments = (
        _assign_shards(docs, links, sharding)
        .select(*IDENTITY_COLUMNS, "shard")
        .distinct()
    )
    rows = join_lookup(
        wrap_rows(docs, *identity()), assignments, IDENTITY_COLUMNS
    ).orderBy("shard", *_SLOT_ORDER)
    unwrap_rows(rows, shard=F.col("shard")).write.partitionBy("shard").parquet(path)


def _assign_shards(
    docs: DataFrame, links: DataFrame | None, sharding: ShardingConfig
) -> DataFrame:
    size = F.expr("nvl(octet_length(text), 0) + 1L AS size")
    sized_docs = wrap_rows(
        docs, *identity(), size, F.monotonically_increasing_id().alias("serial")
    )
    metadata = ScratchTable(
        sized_docs.withColumn("row", F.col("row").dropFields("text")),
        total="nvl(sum(size), 0)",
        largest="nvl(max(size), 0)",
    )
    target_bytes = metadata.figures["total"] / sharding.shards
    max_imbalance = max(2 * sharding.slack * target_bytes, metadata.figures["largest"])
    for node_fraction in (1, 1 / 8, sharding.slack):
        members = _assign_nodes(
            metadata.rows,
            max(target_bytes * max(node_fraction, 1 / BLOCKS_PER_SHARD), 1),
        )
        nodes, loads = _assign_initial_shards(members, target_bytes, sharding.shards)
        if max(loads) - min(loads) <= max_imbalance:
            break

    edges = _edges(build_shared_line_links(docs) if links is None else links, members)
    linked_nodes = ScratchTable(
        join_lookup(nodes, edges.select("node").distinct(), "node", "semi")
    )
    load_bounds = (1 - sharding.slack) * target_bytes, (
        1 + sharding.slack
    ) * target_bytes
    labels = propagate_labels(
        linked_nodes, edges, loads, load_bounds, sharding.min_gain
    ).toDF("node", "moved")
    assignments = join_lookup(nodes, labels, "node", "left").selectExpr(
        "node", "nvl(moved, shard) shard"
    )
    return join_lookup(members, assignments, "node")


def _assign_nodes(rows: DataFrame, max_node_bytes: float) -> DataFrame:
    """Add a ``node`` id per distinct text, salting texts whose copies exceed ``max_node_bytes``.

    The limit is a fixed fraction of the total bytes, which bounds the number of oversized texts.
    """
    text_sizes = rows.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    oversized = text_sizes.filter(f"bytes > {max_node_bytes}d")
    salt_counts = materialize(
        oversized.selectExpr(
            "text_hash", f"ceil(1.2 * bytes / {max_node_bytes}d) AS parts"
        )
    )
    node_sql = "xxhash64(text_hash, pmod(xxhash64(id_order), nvl(parts, 1)))"
    return rows.join(F.broadcast(salt_counts), "text_hash", "left").withColumn(
        "node", F.expr(node_sql)
    )


def _assign_initial_shards(
    members: DataFrame, target_bytes: float, num_shards: int
) -> tuple[DataFrame, list[int]]:
    """Return each node with its ``size`` and initial ``shard``, plus the load of each shard.

    Large nodes get their own block and the rest are hashed into blocks, so there are at most twice
    :data:`BLOCKS_PER_SHARD` per shard. Blocks are assigned largest first to the least-loaded shard.
    """
    is_large = f"size > {target_bytes / BLOCKS_PER_SHARD}d"
    block_col = F.expr(
        f"if({is_large}, node, pmod(node, {num_shards * BLOCKS_PER_SHARD}))"
    )
    nodes = materialize(members.groupBy("node").agg(F.sum("size").alias("size")))
    nodes = nodes.withColumn("block", block_col)
    block_sizes = nodes.groupBy("block").sum("size").collect()
    load_heap = [(0, shard) for shard in range(num_shards)]
    assignments = []
    for block_id, size in sorted(block_sizes, key=lambda row: (-row[1], row[0])):
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, shard))
        assignments.append({"block": block_id, "shard": shard})
    assignments_col = F.from_json(
        F.lit(json.dumps(assignments)), "array<struct<block: bigint, shard: int>>"
    )
    block_shards = members.sparkSession.range(0, 1, 1, 1).select(
        F.inline(assignments_col)
    )
    loads = [load for load, _ in sorted(load_heap, key=lambda entry: entry[1])]
    return nodes.join(F.broadcast(block_shards), "block").drop("block"), loads


def _edges(links: DataFrame, members: DataFrame) -> DataFrame:
    """Build bidirectional edges between distinct nodes, summing the link weights.

    If several texts share a document id, its links attach to only one of them.
    """
    doc_nodes = members.groupBy(F.col("row.doc_id").alias("doc_id")).agg(
        F.min("node").alias("node")
    )
    positive_links = links.select("doc_id", "other_id", "weight").filter("weight > 0")
    with_source = join_lookup(positive_links, doc_nodes, "doc_id")
    edges = join_lookup(
        with_source, doc_nodes.toDF("other_id", "other"), "other_id"
    ).filter("node != other")
    directed_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)", "weight"
    )
    return materialize(
        directed_edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
    )
