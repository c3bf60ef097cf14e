"""Task-level functions for edge matrices: transition extraction, tile assembly and multiplication."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

EDGE_COLUMNS = ["source", "target"]
TRANSITION_SCHEMA = "source bigint, target bigint"
BUNDLE_SCHEMA = (
    "tile int, source array<bigint>, target array<bigint>, weight array<bigint>"
)
# A tile's edges are sorted by source, and ``lengths`` holds the edge count per source.
TILE_SCHEMA = "tile int, targets bigint, lengths binary, target binary, weight binary"
TILE_SUMS_SCHEMA = "tile int, sums array<double>"


def extract_transitions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield transitions between each user's first ratings of distinct movies.

    The input must contain each user's complete rating history.
    """
    if not (batches := list(batches)):
        return
    ratings = pa.Table.from_batches(batches)
    (user, _), (time_rank, _), (movie, movie_ids) = (
        _dense_rank(ratings[name]) for name in ("user_id", "event_sec", "movie_id")
    )
    order = np.argsort(time_rank * len(movie_ids) + movie)
    user, position = np.divmod(
        np.sort(user[order] * len(order) + np.arange(len(order))), len(order)
    )
    movie = movie[order[position]]
    user, movie = np.divmod(pd.unique(user * len(movie_ids) + movie), len(movie_ids))
    left = np.flatnonzero(user[:-1] == user[1:])
    transitions = pa.record_batch(
        [movie_ids.take(movie[left]), movie_ids.take(movie[left + 1])], EDGE_COLUMNS
    )
    yield transitions.filter(transitions["source"].is_valid())


def bundle_edges_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a task's transitions into count-weighted edges, with one row per tile."""
    if not (batches := list(batches)):
        return
    transitions = pa.Table.from_batches(batches)
    ranks, (tiles, sources, targets) = zip(
        *[_dense_rank(transitions[name]) for name in ("tile", *EDGE_COLUMNS)]
    )
    shape = len(tiles), len(sources), len(targets)
    flat_indices, weights = np.unique(
        np.ravel_multi_index(ranks, shape), return_counts=True
    )
    tile, source, target = np.unravel_index(flat_indices, shape)
    offsets = np.searchsorted(tile, np.arange(len(tiles) + 1))
    edges = sources.take(source), targets.take(target), weights
    list_arrays = [pa.ListArray.from_arrays(offsets, column) for column in edges]
    yield pa.record_batch([tiles, *list_arrays], ["tile", *EDGE_COLUMNS, "weight"])


def assemble_tile(bundles: pa.Table, blocks: pa.Table) -> pa.Table:
    """Merge a tile's duplicate edges and encode endpoints as indices into its two blocks' ``ids``."""
    indices, shape = [], []
    for side in EDGE_COLUMNS:
        ids = pc.list_flatten(
            blocks.filter(pc.equal(blocks["side"], side))["ids"]
        ).combine_chunks()
        indices.append(
            pc.index_in(pc.list_flatten(bundles[side]), ids).to_numpy().astype(np.int64)
        )
        shape.append(len(ids))
    flat_indices, inverse = np.unique(
        indices[0] * shape[1] + indices[1], return_inverse=True
    )
    source, target = np.divmod(flat_indices, shape[1])
    return pa.table(
        {
            "tile": blocks["tile"][:1],
            "targets": [shape[1]],
            "lengths": [_pack_integers(np.bincount(source, minlength=shape[0]))],
            "target": [_pack_integers(target)],
            "weight": [
                _pack_integers(
                    np.bincount(inverse, pc.list_flatten(bundles["weight"]).to_numpy())
                )
            ],
        }
    )


def multiply_tiles(
    batches: Iterable[pa.RecordBatch], backward: bool
) -> Iterator[pa.RecordBatch]:
    """Multiply each tile by its ``offers`` vector, yielding a weighted sum per movie."""
    for batch in batches:
        for tile in batch.to_struct_array():
            vector = tile["offers"].values.to_numpy()
            lengths, target, weight = (
                _unpack_integers(tile[n]) for n in ("lengths", "target", "weight")
            )
            if backward:
                source = np.repeat(np.arange(len(lengths)), lengths)
                sums = np.bincount(source, vector[target] * weight, len(lengths))
            else:
                contributions = np.repeat(vector, lengths) * weight
                sums = np.bincount(target, contributions, tile["targets"].as_py())
            sums_array = pa.ListArray.from_arrays(
                [0, len(sums)], sums.astype(np.float64, copy=False)
            )
            yield pa.record_batch(
                {"tile": pa.array([tile["tile"]]), "sums": sums_array}
            )


def _dense_rank(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Return each row's dense rank and the sorted distinct values, with nulls first."""
    encoded = pc.dictionary_encode(column.combine_chunks(), "encode")
    order = np.argsort(
        encoded.dictionary.cast("int64").fill_null(-(1 << 63)).to_numpy()
    )
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return ranks[encoded.indices.to_numpy()], encoded.dictionary.take(order)


def _pack_integers(values: np.ndarray) -> bytes:
    """Serialize integers in the smallest signed dtype that fits, followed by its type code."""
    dtype = np.min_scalar_type(~int(values.max(initial=0)))
    return values.astype(dtype).tobytes() + dtype.char.encode()


def _unpack_integers(packed: pa.BinaryScalar) -> np.ndarray:
    buffer = packed.as_buffer()
    return np.frombuffer(buffer[:-1], chr(buffer[-1]))
