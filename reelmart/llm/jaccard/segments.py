"""Partition shingle sets into segments for pigeonhole filtering.

Two sets that differ in at most ``h`` shingles differ in at most ``h`` segments of any partition of
all shingles (Deng et al., "An efficient partition based method for exact set similarity joins",
2015). Sets are bucketed into bands by size, and each band has its own partition. A pair is matched
in the *primary* band of its smaller set, so the larger set may be replicated to a lower band.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelmart.llm.core import arrays
from reelmart.llm.core.words import Words, to_utf8_bytes, window_hashes

_BAND_STARTS = np.append(1, 8 * 1.5 ** np.arange(50)).astype(np.int64)
# Using more segments than the pigeonhole principle requires allows a choice of which to probe.
_SEGMENTS_PER_DIFFERENCE = 1.25


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and minimum Jaccard similarity (``percent``) for two documents to match.

    Words are split on ASCII whitespace and compared ignoring ASCII case. A text with fewer than
    ``shingle_words`` words is one shingle; a text without words has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be 1 to 100 percent"
            )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle count per text and a flat array of 64-bit shingle hashes."""
        words = Words(to_utf8_bytes(texts), fold_case=True)
        hashes, starts, shingle_counts = words.phrases(
            words.hashes(), self.shingle_words, 0
        )
        return _deduplicate_shingles(
            window_hashes(hashes, self.shingle_words)[starts], shingle_counts
        )

    def numbered_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`hashed_sets`, but with collision-free ids valid only within ``texts``."""
        words = Words(to_utf8_bytes(texts), fold_case=True)
        word_ids, starts, shingle_counts = words.phrases(
            words.numbered()[0], self.shingle_words, -1
        )
        shingles = pa.py_buffer(
            word_ids[starts[:, None] + np.arange(self.shingle_words)].tobytes()
        )
        shingle_type = pa.binary(word_ids.itemsize * self.shingle_words)
        encoded = pa.Array.from_buffers(
            shingle_type, len(starts), [None, shingles]
        ).dictionary_encode()
        return _deduplicate_shingles(encoded.indices.to_numpy(), shingle_counts)

    def differences(
        self, size: np.ndarray, other_size: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the largest symmetric difference allowed with ``other_size`` (default: any size)."""
        other_size = size * 100 // self.percent if other_size is None else other_size
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)


class Segments:
    """Shingle sets, replicated to every band where they may match and segmented per band.

    A *placement* is one set in one band. Per-placement arrays: ``texts`` (source text index),
    ``sizes``, ``bands``, ``counts`` (number of segments) and ``tolerance`` (largest symmetric
    difference allowed for a match in that band).

    Per-segment arrays: ``placement``, ``number`` (index within the placement), ``members`` (shingle
    count) and ``key`` (a hash shared by equal subsets in the same segment of the same band).
    """

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        set_sizes, shingles = similarity.hashed_sets(texts)
        primary_band = _size_to_band(set_sizes)
        min_band = _size_to_band(-(-set_sizes * similarity.percent // 100))
        placement_counts = np.where(set_sizes > 0, primary_band - min_band + 1, 0)
        self.texts = arrays.list_parent_indices(placement_counts)
        self.bands = arrays.concat_ranges(min_band, placement_counts)
        self.sizes, band_max_sizes = (
            set_sizes[self.texts],
            _BAND_STARTS[self.bands + 1] - 1,
        )
        self.tolerance = np.where(
            self.bands == primary_band[self.texts],
            similarity.differences(self.sizes),
            similarity.differences(self.sizes, band_max_sizes),
        )
        self.counts = (
            similarity.differences(band_max_sizes) * _SEGMENTS_PER_DIFFERENCE
        ).astype(int) + 3

        self.placement = arrays.list_parent_indices(self.counts)
        self.number = arrays.concat_ranges(np.zeros_like(self.counts), self.counts)
        set_starts = arrays.sizes_to_offsets(set_sizes)[self.texts]
        self._shingles = shingles[arrays.concat_ranges(set_starts, self.sizes)]
        local_segment = (self._shingles >> 33).view(np.int64) * np.repeat(
            self.counts, self.sizes
        ) >> 31
        self._segment = local_segment + np.repeat(
            arrays.sizes_to_offsets(self.counts)[:-1], self.sizes
        )
        self.members = np.bincount(self._segment, minlength=len(self.number))
        self.key = arrays.mix64(self.bands[self.placement] << 32 | self.number + 1)
        np.add.at(self.key, self._segment, self._shingles)

    def deletions(self) -> pa.Array:
        """Return each segment's one-deletion neighbourhood: its keys with one shingle removed."""
        keys = (self.key[self._segment] - self._shingles)[
            np.argsort(self._segment, kind="stable")
        ]
        offsets = arrays.sizes_to_offsets(self.members).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, keys.view(np.int64))


def _size_to_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(_BAND_STARTS, sizes, "right") - 1


def _deduplicate_shingles(
    shingles: np.ndarray, shingle_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    text_indices, distinct_shingles = arrays.distinct_per_list(shingles, shingle_counts)
    return np.bincount(text_indices, minlength=len(shingle_counts)), distinct_shingles
