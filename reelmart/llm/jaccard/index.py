"""An inverted index of segment subsets and their one-deletion neighbourhoods.

Probing a segment's subset finds the sets that match exactly in that segment; all others have at
least one difference there. Also probing deletions finds the sets that differ by one shingle; all
others have at least two. Each of these probes counts as one *unit*. A set needs one more unit than
its maximum allowed number of differences, and picks those with the shortest posting lists.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.core import tasks
from reelmart.llm.jaccard.segments import Segments, SimilarityConfig
from reelmart.scaling.joins import join_lookup
from reelmart.sources.scratch import ScratchTable

# ``spare`` is how many probe units (two per segment) a set can skip in a given band.
_PLACEMENT_COLUMNS = ["node", "size", "band", "spare", "segment"]
_SEGMENT_SCHEMA = """
    node bigint, size int, band int, spare int, segment int, key bigint, deletions array<bigint>
"""


class SegmentIndex:
    """A materialized inverted index over text segments.

    ``entries`` contains all subsets, plus only the deletions that match a subset, since deletions
    are never compared with each other. A posting list is identified by its key for subsets, and by
    the key's bitwise complement for deletions.

    ``lookups`` contains the posting lists each set must probe to find all its matches. A set's
    ``crowding`` is the number of other sets in the longest of those lists, or the geometric mean
    over its subsets' lists if that is greater.
    """

    def __init__(self, texts_df: DataFrame, similarity: SimilarityConfig):
        self._similarity = similarity
        segments_df = tasks.map_chunks(
            texts_df, partial(_build_segment_rows, similarity), _SEGMENT_SCHEMA
        )
        subsets_df = segments_df.selectExpr(
            *_PLACEMENT_COLUMNS, "key", "true AS is_subset"
        )
        deletions_df = segments_df.selectExpr(
            *_PLACEMENT_COLUMNS, "explode(deletions) AS key", "false AS is_subset"
        )
        matched_deletions_df = join_lookup(
            deletions_df, subsets_df.select("key").distinct(), "key", "semi"
        )
        self.entries = ScratchTable(subsets_df.union(matched_deletions_df))
        self.lookups = ScratchTable(
            _allocate_probes(self.entries.rows), crowding="nvl(max(crowding), 0)"
        )

    def candidates(self, lookups_df: DataFrame) -> DataFrame:
        """Join lookups to their posting lists and return the pairs that pass the size filter."""
        postings_df = self.entries.rows.selectExpr(
            "if(is_subset, key, ~key) AS list", "node AS other", "size AS other_size"
        )
        min_size = "least(size, other_size)"
        max_size = "greatest(size, other_size)"
        return (
            join_lookup(lookups_df, postings_df, "list")
            .filter(
                f"node != other AND 100L * {min_size} >= {self._similarity.percent}L * {max_size}"
            )
            .select("node", "size", "other", "other_size")
        )

    def discard(self) -> None:
        """Release the index's scratch tables."""
        self.entries.discard()
        self.lookups.discard()


def _allocate_probes(entries_df: DataFrame) -> DataFrame:
    """Rank probe units by posting list length and skip the ``spare`` most expensive ones.

    A segment's second unit depends on its first, so it never ranks as cheaper, even if its own
    posting lists are empty.
    """
    list_lengths_df = entries_df.groupBy("key").agg(
        F.expr("count_if(is_subset) AS subsets"),
        F.expr("count_if(NOT is_subset) AS deletions"),
    )
    probes_expr = """if(is_subset,
        array((1 AS unit, key AS list, subsets - 1 AS cost), (2 unit, ~key list, deletions cost)),
        array((2 AS unit, key AS list, subsets AS cost)))"""
    node_window = "OVER (PARTITION BY node)"
    segment_window = "OVER (PARTITION BY node, band, segment)"
    cost_columns = {
        f"cost_{n}": F.expr(f"sum(if(unit = {n}, cost, 0)) {segment_window}")
        for n in (1, 2)
    }
    unit_cost = F.expr("if(ranked_unit = 1, cost_1, greatest(cost_1, cost_2))")
    cost_window = Window.partitionBy("node", "band").orderBy(
        unit_cost.desc(), F.desc("segment"), F.desc("ranked_unit")
    )
    return (
        join_lookup(
            entries_df, list_lengths_df.filter("subsets + deletions > 1"), "key"
        )
        .selectExpr(*_PLACEMENT_COLUMNS, f"inline({probes_expr})")
        .filter("cost > 0")
        .repartition("node")
        .withColumns(cost_columns)
        .withColumn(
            "typical", F.expr(f"exp(avg(if(unit = 1, ln(cost), NULL)) {node_window})")
        )
        .withColumn("ranked_unit", F.expr("explode(sequence(unit, 2))"))
        .withColumn("place", F.dense_rank().over(cost_window))
        .filter("place > spare AND ranked_unit = unit")
        .selectExpr(
            "node",
            "size",
            "list",
            f"greatest(max(cost) {node_window}, typical) AS crowding",
        )
    )


def _build_segment_rows(
    similarity: SimilarityConfig, chunk: pa.RecordBatch
) -> tasks.Columns:
    segments = Segments(chunk["text"], similarity)
    placement_columns = {
        "node": chunk["node"].to_numpy()[segments.texts],
        "size": segments.sizes,
        "band": segments.bands,
        "spare": 2 * segments.counts - (segments.tolerance + 1),
    }
    return {
        name: values[segments.placement] for name, values in placement_columns.items()
    } | {
        "segment": segments.number,
        "key": segments.key.view(np.int64),
        "deletions": segments.deletions(),
    }
