"""Tokenize batches of UTF-8 texts into arrays of word offsets, hashes and spans."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelmart.llm.core.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    list_parent_indices,
    concat_ranges,
    sum_per_list,
)

WHITE_SPACE = b" \t\n\v\f\r"
SPANS_TYPE = "array<struct<start: int, end: int>>"

_CELL_BYTES = 8
_CELL_MASKS = np.array([256**size - 1 for size in range(_CELL_BYTES + 1)], np.uint64)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` entries, indexed by its start position."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_size += step
    return hashes


@dataclass(frozen=True)
class Spans:
    """Half-open ranges of word positions within texts. ``owners`` holds each span's text index."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def from_arrow(cls, span_lists: pa.Array) -> "Spans":
        """Read spans from a column of :data:`SPANS_TYPE`."""
        starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
        return cls(
            list_parent_indices(span_lists.value_lengths().fill_null(0).to_numpy()),
            starts,
            ends,
        )

    def to_arrow(self, num_texts: int) -> pa.Array:
        """Convert to a column of :data:`SPANS_TYPE`. The spans must already be merged."""
        fields = [self.starts.astype(np.int32), self.ends.astype(np.int32)]
        spans = pa.StructArray.from_arrays(fields, ["start", "end"])
        offsets = sizes_to_offsets(
            np.bincount(self.owners, minlength=num_texts)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, spans)

    def __add__(self, other: "Spans") -> "Spans":
        return Spans(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        )

    def merged(self) -> "Spans":
        """Merge overlapping and adjacent spans and return them in sorted order."""
        base = self.owners.astype(np.int64) << 32
        starts = np.sort(base + self.starts)
        ends = np.sort(base + self.ends)
        is_new_span = starts > np.roll(ends, 1)
        is_new_span[:1] = True
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        return Spans(starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)

    def covered(self, num_texts: int) -> np.ndarray:
        """Count the words covered in each text. The spans must already be merged."""
        return sum_per_list(
            self.owners, (self.ends - self.starts).astype(np.int64), num_texts
        )


class Words:
    """A batch of texts split into words on ``separators``, with words indexed across the batch.

    ``counts`` holds each text's word count and ``firsts`` the index of its first word.
    ``separators`` must include the line feed. ``fold_case`` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITE_SPACE,
        fold_case: bool = False,
    ):
        self.texts = texts
        joined = b"\n".join([b"", *texts, b"\n" * _CELL_BYTES])
        self._data = joined.lower() if fold_case else joined
        self._origins = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        is_word_byte = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(self._data.translate(is_word_byte), bool)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.firsts = np.searchsorted(self._edges, self._origins) // 2
        self.counts = np.diff(self.firsts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in eight-byte blocks."""
        blocks = np.ndarray(
            len(self._data) - _CELL_BYTES + 1, "<u8", self._data, strides=(1,)
        )

        def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            content = (
                blocks[positions] & _CELL_MASKS[np.minimum(bytes_left, _CELL_BYTES)]
            )
            return mix64(mix64(content) + bytes_left.view(np.uint64))

        sizes = self.ends - self.starts
        hashes = hash_blocks(self.starts, sizes)
        long_words = np.flatnonzero(sizes > _CELL_BYTES)
        extra_block_counts = (sizes[long_words] - 1) // _CELL_BYTES
        word_indices = np.repeat(long_words, extra_block_counts)
        offsets = (
            concat_ranges(np.ones_like(long_words), extra_block_counts) * _CELL_BYTES
        )
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                self.starts[word_indices] + offsets, sizes[word_indices] - offsets
            ),
        )
        return hashes

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their ids and the vocabulary."""
        gaps_and_words = to_binary_array(self._data, np.concatenate(([0], self._edges)))
        encoded = gaps_and_words.take(
            np.arange(1, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every n-gram within a text, and the n-gram count per text."""
        ngram_counts = np.maximum(self.counts - ngram_size + 1, 0)
        return concat_ranges(self.firsts[:-1], ngram_counts), ngram_counts

    def phrases(
        self, values: np.ndarray, ngram_size: int, pad_value: int
    ) -> tuple[np.ndarray, ...]:
        """Like :meth:`windows`, but left-pad each short, non-empty text to form one n-gram.

        ``values`` has one entry per word. Returns the padded values, the n-gram start indices
        into them, and the n-gram count per text.
        """
        pad_sizes = np.where(
            self.counts > 0, np.maximum(ngram_size - self.counts, 0), 0
        )
        padded = np.insert(values, np.repeat(self.firsts[:-1], pad_sizes), pad_value)
        ngram_counts = np.maximum(self.counts + pad_sizes - ngram_size + 1, 0)
        return (
            padded,
            concat_ranges(sizes_to_offsets(self.counts + pad_sizes)[:-1], ngram_counts),
            ngram_counts,
        )

    def without(self, spans: Spans) -> pa.Array:
        """Return each text with the already merged ``spans`` removed, or null if it has no spans.

        Also removes the separators after each span, or those before it if the span ends the text.
        """
        boundaries_by_text: dict[int, list[int]] = {}
        for text_index, start, end in zip(
            *(column.tolist() for column in vars(spans).values())
        ):
            first_word = self.firsts[text_index]
            text_offset = self._origins[text_index]
            if end < self.counts[text_index]:
                byte_range = [
                    self.starts[first_word + start] - text_offset,
                    self.starts[first_word + end] - text_offset,
                ]
            else:
                previous_word_end = (
                    self.ends[first_word + start - 1] - text_offset if start else 0
                )
                byte_range = [previous_word_end, len(self.texts[text_index])]
            boundaries_by_text.setdefault(text_index, [0]).extend(byte_range)
        clean_texts: list[bytes | None] = [None] * len(self.texts)
        for text_index, boundaries in boundaries_by_text.items():
            retained_ranges = zip(boundaries[::2], [*boundaries[1::2], None])
            clean_texts[text_index] = b"".join(
                self.texts[text_index][start:end] for start, end in retained_ranges
            )
        return pa.array(clean_texts, pa.binary())
