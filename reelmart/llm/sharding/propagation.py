"""Balanced label propagation (Ugander and Backstrom, 2013) using only DataFrame operations.

In each iteration, every node proposes a move to the shard holding most of its edge weight.
Proposals are aggregated into *move groups* (the ``ticket`` column) by origin, destination and gain,
and the highest-gain groups are approved subject to the shard load bounds. Moves in opposite
directions offset each other.
"""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.scaling.joins import join_sized_lookup
from reelmart.sources.scratch import ScratchTable

# Each pair of shards has at most one move group per gain-per-byte level and hash bucket.
GAIN_LEVELS = 16
NUM_BUCKETS = 8


class MoveGroup(NamedTuple):
    """Proposed moves that are approved or rejected together."""

    number: int
    origin: int
    destination: int
    size: int
    gain: float


def propagate_labels(
    initial_assignments: ScratchTable,
    edges: DataFrame,
    loads: Sequence[int],
    load_bounds: tuple[float, float],
    min_gain: float,
) -> DataFrame:
    """Refine ``initial_assignments`` (``node``, ``size``, ``shard``) and return each node's shard.

    ``edges`` (``node``, ``other``, ``weight``) must list every edge in both directions, and
    ``loads`` includes isolated nodes. A load within ``load_bounds`` stays within them, and one
    outside never moves further away. Stops once two iterations together reduce the edge-cut weight
    by no more than the fraction ``min_gain``.
    """
    assignments = initial_assignments.rows
    loads = list(loads)
    cut_weights = []
    checkpoint = initial_assignments
    for iteration in count():
        proposals = _propose_moves(
            assignments, initial_assignments.size, edges, len(loads), iteration
        )
        previous_checkpoint = checkpoint
        checkpoint = ScratchTable(proposals, cut="nvl(sum(cut), 0)")
        previous_checkpoint.discard()
        cut_weights.append(checkpoint.figures["cut"])
        if not cut_weights[-1] or (
            iteration >= 2 and cut_weights[-1] >= (1 - min_gain) * cut_weights[-3]
        ):
            break
        grouped_proposals = checkpoint.rows.dropna(subset="ticket").groupBy(
            "ticket", "shard", "wanted"
        )
        move_groups = [
            MoveGroup(*row) for row in grouped_proposals.sum("size", "gain").collect()
        ]
        approved, loads = approve_moves(move_groups, loads, load_bounds)
        approved_ids = ", ".join(str(group.number) for group in approved) or "NULL"
        shard_expr = f"if(ticket IN ({approved_ids}), wanted, shard) AS shard"
        assignments = checkpoint.rows.selectExpr("node", "size", shard_expr)
    return checkpoint.rows.select("node", "shard")


def approve_moves(
    move_groups: Sequence[MoveGroup],
    loads: Sequence[int],
    load_bounds: tuple[float, float],
) -> tuple[set[MoveGroup], list[int]]:
    """Return the move groups allowed by ``load_bounds`` and the resulting shard loads.

    All groups start out approved. While a shard is overloaded or underloaded, its incoming or
    outgoing group, respectively, with the lowest gain per byte is rolled back.
    """
    ranked = sorted(
        move_groups, key=lambda group: (group.gain / group.size, group), reverse=True
    )
    incoming = [[] for _ in loads]
    outgoing = [[] for _ in loads]
    approved, new_loads = set(ranked), list(loads)
    for group in ranked:
        incoming[group.destination].append(group)
        outgoing[group.origin].append(group)
        new_loads[group.origin] -= group.size
        new_loads[group.destination] += group.size
    pending_shards = set(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        is_overloaded = new_loads[shard] > max(load_bounds[1], loads[shard])
        if is_overloaded or new_loads[shard] < min(load_bounds[0], loads[shard]):
            group = (incoming if is_overloaded else outgoing)[shard].pop()
            if group in approved:
                approved.remove(group)
                new_loads[group.origin] += group.size
                new_loads[group.destination] -= group.size
            pending_shards |= {group.origin, group.destination}
    return approved, new_loads


def _propose_moves(
    assignments: DataFrame,
    num_nodes: int,
    edges: DataFrame,
    num_shards: int,
    iteration: int,
) -> DataFrame:
    """Return each node's ``cut`` edge weight and, if it proposes a move, its group id (``ticket``).

    To stop two neighbours from swapping shards, a node moves only towards neighbours with smaller
    ids in even iterations and larger ids in odd iterations.
    """
    neighbours = join_sized_lookup(
        edges, assignments.selectExpr("node AS other", "shard"), num_nodes, "other"
    )
    eligible_expr = f"other {'>' if iteration % 2 else '<'} node AS leads"
    votes = neighbours.selectExpr("node", "shard", "weight", eligible_expr)
    shard_weights = (
        votes.unionByName(assignments, allowMissingColumns=True)
        .groupBy("node", "shard")
        .agg(
            *map(
                F.expr,
                ("nvl(sum(weight), 0) pull", "any(leads) leads", "max(size) size"),
            )
        )
    )
    best_shard_expr = "max(if(leads, struct(pull, shard), NULL))"
    proposals = shard_weights.groupBy("node").agg(
        F.expr("max(size) AS size"),
        F.expr("max(nvl2(size, shard, NULL)) AS shard"),
        F.expr("sum(nvl2(size, 0, pull)) AS cut"),
        F.expr(f"{best_shard_expr}.shard AS wanted"),
        F.expr(f"{best_shard_expr}.pull - max(nvl2(size, pull, NULL)) AS gain"),
    )
    level_expr = f"least(greatest(int(log2(size / gain)) + 4, 0), {GAIN_LEVELS - 1})"
    bucket_expr = f"pmod(hash(node, {iteration}), {NUM_BUCKETS})"
    group_id_expr = f"((shard * {num_shards}L + wanted) * {GAIN_LEVELS} + {level_expr}) * {NUM_BUCKETS} + {bucket_expr}"
    return proposals.withColumn(
        "ticket", F.expr(f"if(gain > 0, {group_id_expr}, NULL)")
    )
