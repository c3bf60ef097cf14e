"""Connected components by graph contraction, merging nodes within each partition first."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.core import arrays, tasks
from reelmart.scaling.joins import join_lookup
from reelmart.sources.scratch import ScratchTable

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> ScratchTable:
    """Label each ``node`` in the edge list (``node``, ``other``) with its ``component``.

    A component is identified by one of its nodes. Each iteration merges a node into the node with
    the smallest hash that it is connected to in any partition. Reseeding the hash shrinks even a
    long chain by a constant factor per iteration.
    """
    remaining_edges = ScratchTable(edges_df.select("node", "other"))
    mappings: list[ScratchTable] = []
    while remaining_edges.size or not mappings:
        partitioned_df = remaining_edges.rows.repartition(
            remaining_edges.size // edges_per_task + 1
        )
        schema = "node bigint, component bigint, draw bigint"
        local_labels_df = tasks.map_partitions(
            partitioned_df, partial(_contract_partition_edges, len(mappings)), schema
        )
        mapping = ScratchTable(
            local_labels_df.groupBy("node").agg(
                F.min_by("component", "draw").alias("component")
            )
        )
        mappings.append(mapping)
        src_labelled_df = join_lookup(remaining_edges.rows, mapping.rows, "node")
        labelled_df = join_lookup(
            src_labelled_df, mapping.rows.toDF("other", "other_component"), "other"
        )
        cross_edges_df = labelled_df.filter("component != other_component").select(
            "component", "other_component"
        )
        previous_edges = remaining_edges
        remaining_edges = ScratchTable(cross_edges_df.distinct().toDF("node", "other"))
        previous_edges.discard()
    remaining_edges.discard()

    labels = mappings.pop()
    for mapping in reversed(mappings):
        roots_df = labels.rows.toDF("component", "root")
        resolved_df = join_lookup(
            mapping.rows, roots_df, "component", "left"
        ).selectExpr("node", "nvl(root, component) AS component")
        previous_labels = labels
        labels = ScratchTable(resolved_df)
        previous_labels.discard()
        mapping.discard()
    return labels


def _contract_partition_edges(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    edge_arrays = [
        np.column_stack([batch["node"], batch["other"]]) for batch in batches
    ]
    endpoints = np.concatenate([np.empty((0, 2), np.int64), *edge_arrays]).ravel()
    hashes, first_indices, edges = np.unique(
        arrays.mix64(endpoints + seed).view(np.int64), True, True
    )
    nodes = endpoints[first_indices]
    edges = edges.reshape(-1, 2)
    parent = np.arange(len(hashes))
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield {"node": nodes, "component": nodes[parent], "draw": hashes[parent]}
