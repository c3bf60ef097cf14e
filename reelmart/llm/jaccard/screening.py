"""Prefilter for the similarity join: use the segment index to prune sets that cannot match.

A set with more unshared segments than allowed differences needs no index lookup, because its
cheapest allocation has zero cost. This applies to most of a corpus and can be determined from the
subsets alone, so one-deletion neighbourhoods are built only for the remaining candidates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmart.llm.core import arrays, tasks
from reelmart.llm.jaccard.segments import Segments, SimilarityConfig

GROUP_SHINGLES = 4_000_000

# ``needed`` is the minimum number of shared segments for a placement to have a possible match.
_MATCH_COUNT_DTYPE = np.dtype(
    [("shared", "<i4"), ("node", "<i8"), ("band", "i1"), ("needed", "<i4")]
)
# Keys are truncated to 32 bits; a hash collision only adds false-positive candidates.
_SUBSET_DTYPE = np.dtype([("key", "<u4"), *_MATCH_COUNT_DTYPE.descr])


def suspects(
    texts: DataFrame, num_shingles: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``node`` of each text that may match another, given the total shingle count."""
    groups = tasks.compute_num_tasks(texts.sparkSession, num_shingles, GROUP_SHINGLES)
    emit_fn = partial(_emit_subsets, similarity, groups)
    packed_subsets = tasks.map_chunks(
        texts, emit_fn, tasks.PACKED_RECORDS_SCHEMA, tasks.LARGE_CHUNK_BYTES // 2
    )
    tallies = tasks.map_groups(
        packed_subsets,
        groups,
        _SUBSET_DTYPE,
        partial(_count_shared_subsets, groups),
        tasks.PACKED_RECORDS_SCHEMA,
    )
    return tasks.map_groups(
        tallies, groups, _MATCH_COUNT_DTYPE, _filter_by_shared_count, "node bigint"
    )


def _emit_subsets(
    similarity: SimilarityConfig, groups: int, chunk: pa.RecordBatch
) -> tasks.Columns:
    """Emit a record for each non-empty subset, partitioned by key.

    When a key repeats within the chunk, only its first record is partitioned by key. The rest are
    already known to be shared and are partitioned by node, so a hot key does not cause skew.
    """
    nodes, first_indices = np.unique(chunk["node"], return_index=True)
    segments = Segments(chunk["text"].take(first_indices), similarity)
    non_empty = np.flatnonzero(segments.members)
    keys = segments.key[non_empty]
    placement = segments.placement[non_empty]
    min_shared = (
        np.bincount(placement, minlength=len(segments.texts)) - segments.tolerance
    )

    subsets = np.zeros(len(keys), _SUBSET_DTYPE)
    subsets["key"], subsets["node"] = keys >> 8, nodes[segments.texts][placement]
    subsets["band"], subsets["needed"] = (
        segments.bands[placement],
        min_shared[placement],
    )
    order = np.argsort(keys)
    is_run_start = arrays.run_start_mask(keys[order])
    subsets["shared"][order[arrays.duplicate_run_mask(is_run_start)]] = 1
    duplicate_indices = order[~is_run_start]
    keys[duplicate_indices] = subsets["node"][duplicate_indices]
    return tasks.pack_records(subsets, keys % groups)


def _count_shared_subsets(groups: int, subsets: np.ndarray) -> tasks.Columns:
    order = np.argsort(subsets["key"])
    is_run_start = arrays.run_start_mask(subsets["key"][order])
    run_ids = np.cumsum(is_run_start) - 1
    has_multiple_nodes = np.zeros(run_ids[-1] + 1, bool)
    has_multiple_nodes[
        run_ids[arrays.run_start_mask(subsets["node"][order]) & ~is_run_start]
    ] = True
    subsets["shared"][order[has_multiple_nodes[run_ids]]] = 1
    relevant_subsets = subsets.compress(
        (subsets["shared"] > 0) | (subsets["needed"] <= 0)
    )
    tallies = _summed(
        relevant_subsets[list(_MATCH_COUNT_DTYPE.names)].astype(_MATCH_COUNT_DTYPE)
    )
    return tasks.pack_records(tallies, tallies["node"] % groups)


def _filter_by_shared_count(tallies: np.ndarray) -> tasks.Columns:
    tallies = _summed(tallies)
    return {"node": np.unique(tallies["node"][tallies["shared"] >= tallies["needed"]])}


def _summed(tallies: np.ndarray) -> np.ndarray:
    tallies = tallies.take(np.lexsort((tallies["band"], tallies["node"])))
    is_run_start = arrays.run_start_mask(tallies["node"], tallies["band"])
    totals = tallies.compress(is_run_start)
    totals["shared"] = arrays.sum_per_list(
        np.cumsum(is_run_start) - 1, tallies["shared"].copy(), len(totals)
    )
    return totals
