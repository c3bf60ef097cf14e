"""Verify candidate pairs by computing exact Jaccard similarity on words rather than hashes."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.core import arrays, tasks
from reelmart.llm.jaccard.segments import SimilarityConfig
from reelmart.scaling.joins import join_lookup
from reelmart.sources.scratch import ScratchTable

TILE_SHINGLES = 500_000


def verified_links(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> ScratchTable:
    """Return the deduplicated candidate pairs that meet the similarity threshold.

    ``candidates`` has the columns ``node``, ``size``, ``other`` and ``other_size``. Pairs are
    hash-partitioned into tiles on both nodes, so a text is shuffled once per tile instead of once
    per pair. The number of tiles is chosen to bound the work per tile.
    """
    undirected = candidates.selectExpr(
        "least(node, other) AS node",
        "greatest(node, other) AS other",
        "size + other_size AS work",
    )
    pairs = ScratchTable(undirected.distinct(), shingles="nvl(sum(work), 0)")
    num_tiles = tasks.compute_num_tasks(
        texts.sparkSession, pairs.figures["shingles"], TILE_SHINGLES
    )
    grid_size = math.isqrt(num_tiles - 1) + 1
    tile_col = F.expr(
        f"pmod(node, {grid_size}) * {grid_size} + pmod(other, {grid_size}) AS tile"
    )
    tiled_pairs = pairs.rows.select(tile_col, "node", "other")
    tiled_nodes = tiled_pairs.selectExpr(
        "tile", "explode(array(node, other)) AS node"
    ).distinct()
    tiled_texts = join_lookup(tiled_nodes, texts, "node").toDF("tile", "node", "text")

    def verify_tile(pairs_table: pa.Table, texts_table: pa.Table) -> pa.Table:
        return _verify_pairs(similarity, pairs_table, texts_table)

    overlaps = (
        tiled_pairs.groupBy("tile")
        .cogroup(tiled_texts.groupBy("tile"))
        .applyInArrow(
            verify_tile, "node bigint, other bigint, n_shared bigint, n_union bigint"
        )
    )
    links = ScratchTable(overlaps)
    pairs.discard()
    return links


def _verify_pairs(
    similarity: SimilarityConfig, pairs: pa.Table, texts: pa.Table
) -> pa.Table:
    pairs, texts = pairs.sort_by("node"), texts.sort_by("node")
    sizes, shingles = similarity.numbered_sets(texts["text"])
    offsets = arrays.sizes_to_offsets(sizes)
    left, right = (
        np.searchsorted(texts["node"], pairs[name]) for name in ("node", "other")
    )
    intersection_sizes = np.zeros(len(pairs), np.int64)
    in_left = np.zeros(len(shingles), bool)
    for start, end in pairwise(
        [*np.flatnonzero(arrays.run_start_mask(left)), len(left)]
    ):
        left_shingles = shingles[offsets[left[start]] : offsets[left[start] + 1]]
        right_indices = right[start:end]
        in_left[left_shingles] = True
        is_shared = in_left[
            shingles[arrays.concat_ranges(offsets[right_indices], sizes[right_indices])]
        ]
        intersection_sizes[start:end] = np.add.reduceat(
            is_shared, arrays.sizes_to_offsets(sizes[right_indices])[:-1], dtype=int
        )
        in_left[left_shingles] = False
    union_sizes = sizes[left] + sizes[right] - intersection_sizes
    columns = [pairs["node"], pairs["other"], intersection_sizes, union_sizes]
    overlaps = pa.table(columns, names=["node", "other", "n_shared", "n_union"])
    return overlaps.filter(100 * intersection_sizes >= similarity.percent * union_sizes)
