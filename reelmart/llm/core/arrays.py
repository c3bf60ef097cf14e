"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array."""

from itertools import pairwise

import numpy as np

# SplitMix64 constants: the increment and the two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def list_parent_indices(sizes) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark the first position and every position where any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Mark every position in a run of two or more elements, given a :func:`run_start_mask`."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def sum_per_list(
    parent_indices: np.ndarray, values: np.ndarray, num_lists: int
) -> np.ndarray:
    """Sum the values of each list. Unsigned sums wrap around on overflow."""
    sums = np.zeros(num_lists, values.dtype)
    np.add.at(sums, parent_indices, values)
    return sums


def distinct_per_list(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the parent indices and the distinct values."""
    values = values.copy()
    parent_indices = list_parent_indices(sizes)
    for start, end in pairwise(sizes_to_offsets(sizes).tolist()):
        values[start:end].sort()
    is_run_start = run_start_mask(parent_indices, values)
    return parent_indices[is_run_start], values[is_run_start]


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices of similar total size. Each may exceed ``limit`` by one entry."""
    offsets = sizes_to_offsets(sizes)
    total = offsets[-1] + 1
    slice_ids = offsets[:-1] * -(-total // limit) // total
    return [
        slice(*bounds)
        for bounds in pairwise([*np.flatnonzero(run_start_mask(slice_ids)), len(sizes)])
    ]
