"""Word-level suffix tree over a corpus, built as independent subtrees.

Following Mansour et al., "ERA: efficient serial and parallel suffix tree construction for very long
strings" (2011), prefixes are extended until each matches few enough suffixes, and are then
combined into groups that fit in a task's memory.

Tasks have no random access to the corpus, so each suffix carries its path from the root. To keep
paths small, the tree is truncated at the minimum repeat length, and words are encoded in a reduced
alphabet: a letter is a few bits of the word's hash. A final edge below the letters holds a
fingerprint of the same words, which distinguishes different passages whose letters collide.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from reelmart.llm.core import arrays, tasks
from reelmart.llm.core.words import Words, to_utf8_bytes, window_hashes

LETTER_BITS = 40
# ``path`` holds the letters followed by the fingerprint's high bits; ``check`` holds its low bits.
LEAF_DTYPE = np.dtype(
    [
        ("path", "<u8"),
        ("check", "<u4"),
        ("start", "<i4"),
        ("is_repeat", "?"),
        ("id_order", "<i8"),
        ("text_hash", "<i8"),
    ]
)
# Caps the size of the broadcast prefix table, which takes eight bytes per prefix.
MAX_PREFIXES = 1 << 25
_INITIAL_PREFIX_BITS = 10


@dataclass(frozen=True)
class SuffixTree:
    """Layout of a truncated suffix tree whose deepest nodes are passages of ``depth`` words."""

    depth: int

    @property
    def letters(self) -> int:
        """Number of words in a path encoded as letters; the fingerprint covers all ``depth`` words."""
        return min(self.depth, LETTER_BITS // 2)

    @property
    def letter_width(self) -> int:
        """Number of bits per letter."""
        return LETTER_BITS // self.letters

    def leaves(
        self, docs: pa.RecordBatch, min_path: int = 0, max_path: int = 2**64 - 1
    ) -> np.ndarray:
        """Return a leaf for every full-depth suffix whose path is in the given inclusive range."""
        chunks = tasks.iter_text_chunks([docs], tasks.CHUNK_BYTES // 2)
        return np.concatenate(
            [self._leaves_of_chunk(chunk, min_path, max_path) for chunk in chunks]
        )

    def _leaves_of_chunk(
        self, docs: pa.RecordBatch, min_path: int, max_path: int
    ) -> np.ndarray:
        words = Words(to_utf8_bytes(docs["text"]))
        hashes = words.hashes()
        starts, windows_per_text = words.windows(self.depth)
        packed_letters = hashes >> (64 - self.letter_width) << (64 - self.letter_width)
        num_packed = 1
        while num_packed < self.letters:
            step = min(num_packed, self.letters - num_packed)
            packed_letters = packed_letters[:-step] | packed_letters[step:] >> (
                step * self.letter_width
            )
            num_packed += step
        fingerprints = window_hashes(hashes, self.depth)[starts]
        paths = packed_letters[starts] | fingerprints >> LETTER_BITS
        selected = np.flatnonzero((min_path <= paths) & (paths <= max_path))
        doc_indices = arrays.list_parent_indices(windows_per_text)[selected]

        leaves = np.zeros(len(selected), LEAF_DTYPE)
        leaves["path"], leaves["check"] = paths[selected], fingerprints[selected]
        leaves["start"] = starts[selected] - words.firsts[doc_indices]
        for name in ("id_order", "text_hash"):
            leaves[name] = docs[name].to_numpy()[doc_indices]
        return leaves

    def occurrences(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build the subtree over ``leaves`` and return the indices of repeats and of duplicates.

        The subtree is represented by its sorted leaves and the longest common prefix (LCP) of
        adjacent leaves: an internal node is a run of leaves whose LCP is at least its depth. Under
        a full-depth node, every leaf but the first in corpus order is a repeat of the node's
        passage. A leaf with the same position as a preceding one is a duplicate instead.
        Leaves already flagged as repeats are skipped.
        """
        sorted_indices = np.flatnonzero(~leaves["is_repeat"])
        sorted_indices = sorted_indices[np.argsort(leaves["path"][sorted_indices])]
        packed_letters = leaves["path"][sorted_indices] >> (64 - LETTER_BITS)
        _, differing_bits = np.frexp(packed_letters ^ np.roll(packed_letters, 1))
        lcp = (LETTER_BITS - differing_bits) // self.letter_width
        lcp[:1] = 0
        candidate_indices = sorted_indices[
            arrays.duplicate_run_mask(lcp < self.letters)
        ]

        candidates = leaves.take(candidate_indices)
        node_fields = ("path", "check")
        position_fields = ("id_order", "text_hash", "start")
        sort_order = np.lexsort(
            [candidates[name] for name in reversed(node_fields + position_fields)]
        )
        candidates, indices = candidates.take(sort_order), candidate_indices[sort_order]
        is_new_node = arrays.run_start_mask(*(candidates[name] for name in node_fields))
        is_new_position = arrays.run_start_mask(
            *(candidates[name] for name in position_fields)
        )
        return (
            indices[~is_new_node & is_new_position],
            indices[~is_new_node & ~is_new_position],
        )


@dataclass(frozen=True)
class PrefixGroups:
    """Range partitioning of prefixes into ``count`` groups, with boundary paths in ``bounds``."""

    count: int
    bounds: np.ndarray

    def group_of(self, paths: np.ndarray) -> np.ndarray:
        """Return the group index of each path."""
        return np.searchsorted(self.bounds, paths, "right")

    def path_range(self, groups: range) -> tuple[int, int]:
        """Return the minimum and maximum path covered by a range of groups."""
        start = int(self.bounds[groups.start - 1]) if groups.start else 0
        stop = int(self.bounds[groups.stop - 1]) if groups.stop < self.count else 2**64
        return start, stop - 1


def plan_groups(docs: DataFrame, tree: SuffixTree, group_leaves: int) -> PrefixGroups:
    """Count suffixes by prefix, extend frequent prefixes, and partition them into balanced groups.

    Suffixes with the same path count once per text chunk, since only the first is sent to its
    subtree. Even a passage that occurs in a third of all documents therefore causes no skew.
    """
    sc = docs.sparkSession.sparkContext
    free_bits = np.full(1 << _INITIAL_PREFIX_BITS, 64 - _INITIAL_PREFIX_BITS)
    prefixes = np.arange(len(free_bits), dtype=np.uint64) << free_bits.view(np.uint64)
    while True:
        prefixes_bc = sc.broadcast(prefixes)
        schema = "prefix int, paths bigint, suffixes bigint"
        partial_counts = tasks.map_partitions(
            docs, partial(_count_by_prefix, tree, prefixes_bc), schema
        )
        totals = partial_counts.groupBy("prefix").sum("paths", "suffixes").toArrow()
        prefixes_bc.destroy()
        prefix_indices, distinct_counts, suffix_counts = (
            column.to_numpy() for column in totals.columns
        )
        path_counts = arrays.sum_per_list(
            prefix_indices, distinct_counts, len(prefixes)
        )
        load_factor = np.maximum(path_counts / max(group_leaves // 4, 1), 1)
        extra_bits = np.minimum(
            np.ceil(np.log2(load_factor)).astype(int) + (load_factor > 1), free_bits
        )
        if not extra_bits.any():
            break
        child_counts = 1 << extra_bits
        if child_counts.sum() > MAX_PREFIXES:
            raise ValueError(
                f"groups of {group_leaves} suffixes are too small for this corpus"
            )
        free_bits = np.repeat(free_bits - extra_bits, child_counts)
        extensions = (
            arrays.concat_ranges(np.zeros_like(child_counts), child_counts) << free_bits
        )
        prefixes = np.repeat(prefixes, child_counts) | extensions.view(np.uint64)

    num_groups = tasks.compute_num_tasks(
        docs.sparkSession, int(suffix_counts.sum()), group_leaves
    )
    split_points = np.arange(1, num_groups) * (path_counts.sum() / num_groups)
    return PrefixGroups(
        num_groups, prefixes[np.searchsorted(np.cumsum(path_counts), split_points)]
    )


def _count_by_prefix(tree: SuffixTree, prefixes: Broadcast, batches):
    distinct_counts, suffix_counts = np.zeros((2, len(prefixes.value)), np.int64)
    for chunk in tasks.iter_text_chunks(batches, tasks.LARGE_CHUNK_BYTES):
        paths = np.sort(tree.leaves(chunk)["path"])
        prefix_indices = np.searchsorted(prefixes.value, paths, "right") - 1
        np.add.at(suffix_counts, prefix_indices, 1)
        np.add.at(distinct_counts, prefix_indices[arrays.run_start_mask(paths)], 1)
    seen = np.flatnonzero(suffix_counts)
    yield {
        "prefix": seen,
        "paths": distinct_counts[seen],
        "suffixes": suffix_counts[seen],
    }
