"""FM-index over integer symbols (Ferragina and Manzini, 2000) with vectorized batch queries."""

import numpy as np

from reelmart.llm.core.arrays import (
    duplicate_run_mask,
    sizes_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_start_mask,
)

END_SYMBOL = 0
# Left-pads shorter patterns to a common length.
BLANK_SYMBOL = -1


class BitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )


class WaveletTree:
    """Symbol sequence stored in the wavelet matrix layout, with one bit vector per symbol bit.

    Each level stably partitions the symbols by one bit, with zeros before ones.
    """

    def __init__(self, symbols: np.ndarray):
        max_symbol = int(symbols.max())
        self._levels: list[tuple[int, BitVector, int]] = []
        for bit in reversed(range(max_symbol.bit_length())):
            is_set = symbols & (1 << bit) != 0
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            self._levels.append((1 << bit, BitVector(is_set), len(left)))
            symbols = np.concatenate((left, right))
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(max_symbol + 1, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for bit_mask, vector, num_zeros in self._levels:
            ones_before = vector.rank(positions)
            positions = np.where(
                symbols & bit_mask, num_zeros + ones_before, positions - ones_before
            )
        return positions - self._leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its :meth:`rank` at that position."""
        symbols = np.zeros_like(positions)
        for bit_mask, vector, num_zeros in self._levels:
            is_set = vector[positions]
            ones_before = vector.rank(positions)
            symbols += is_set * bit_mask
            positions = np.where(
                is_set, num_zeros + ones_before, positions - ones_before
            )
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """Burrows-Wheeler transform plus a suffix array sampled every ``sample_step`` text positions.

    The text must end with :data:`END_SYMBOL` and must not contain it anywhere else.
    """

    def __init__(self, text: np.ndarray, sample_step: int = 16):
        suffix_array = build_suffix_array(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._smaller = sizes_to_offsets(np.bincount(text))
        is_sampled = suffix_array % sample_step == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def occurrences(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index in ``patterns`` and the start position in the text of every match.

        Backward search narrows each pattern's suffix array range, from last symbol to first.
        """
        candidates = np.arange(len(patterns))
        bounds = np.tile([0, self._smaller[-1]], (len(patterns), 1))
        for column in reversed(range(patterns.shape[1])):
            symbols = patterns[candidates, column]
            has_symbol = symbols != BLANK_SYMBOL
            symbols = symbols[has_symbol, None]
            ranks = self._preceding.rank(symbols, bounds[has_symbol])
            bounds[has_symbol] = self._smaller[symbols] + ranks
            has_match = bounds[:, 0] < bounds[:, 1]
            candidates = candidates[has_match]
            bounds = bounds[has_match]
        counts = bounds[:, 1] - bounds[:, 0]
        return candidates[list_parent_indices(counts)], self._locate(
            concat_ranges(bounds[:, 0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping each back to a sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.read(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    suffix_array = np.arange(len(text))
    tied = np.arange(len(text))
    ranks = text.astype(np.int64)
    prefix_length = 1
    while len(tied):
        starts = suffix_array[tied]
        keys = ranks[starts] << 32 | ranks.take(starts + prefix_length, mode="clip")
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        suffix_array[tied] = starts = starts[order]
        ranks[starts] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(duplicate_run_mask(is_run_start))
        prefix_length = prefix_length * 2
    return suffix_array
