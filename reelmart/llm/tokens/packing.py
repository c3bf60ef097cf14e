"""Pack documents into training sequences using Harmonic bin packing (Lee and Lee, 1985).

A piece is in size class ``k`` if ``k`` such pieces fit in a sequence and ``k + 1`` do not. Each
class has one open sequence, which closes at ``k`` pieces. This requires no search or coordination
between tasks, so every partition is tokenized and packed in one pass, without a shuffle.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.core import tasks
from reelmart.llm.core.documents import identity
from reelmart.llm.core.words import to_utf8_bytes
from reelmart.llm.tokens.encoding import get_encoder, broadcast_tokenizer

ID_BYTES = 4
_SEQUENCE_SCHEMA = """
    size_class int, n_tokens bigint, ids binary,
    pieces array<struct<
        doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint
    >>
"""


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id, and packing density settings.

    A piece that would leave more than ``max_padding`` of its slot empty is split to fill a slot of
    the next class; at 1, only documents longer than a sequence are split to fit a class. Pieces
    too small for the first ``classes`` size classes are concatenated into mixed sequences.
    """

    capacity: int = 2048
    end_id: int = 1
    classes: int = 16
    max_padding: float = 0.05


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` ids and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


class HarmonicPacker:
    """Keeps one open sequence per class. ``closed`` queues finished ones with their class (None if mixed)."""

    def __init__(self, packing: PackingConfig):
        self._packing = packing
        self._open: dict[int, list[Piece]] = defaultdict(list)
        self._mixed: list[Piece] = []
        self._mixed_room = packing.capacity
        self.closed: deque[tuple[int | None, list[Piece]]] = deque()

    def add(self, remainder: Piece) -> None:
        """Pack a document, splitting it if it is too long or would need too much padding."""
        capacity = self._packing.capacity
        while len(remainder.ids):
            length = min(len(remainder.ids), capacity)
            size_class = capacity // length
            if length < (1 - self._packing.max_padding) * (capacity // size_class):
                size_class += 1
                length = capacity // size_class
            if size_class > self._packing.classes:
                self._add_mixed(remainder)
                return
            piece, remainder = remainder.split(length)
            self._open[size_class].append(piece)
            if len(self._open[size_class]) == size_class:
                self.closed.append((size_class, self._open.pop(size_class)))

    def finish(self) -> None:
        """Repack the open sequences into mixed sequences, of which at most one is left partly full."""
        for size_class in sorted(self._open):
            for piece in self._open.pop(size_class):
                self._add_mixed(piece)
        if self._mixed:
            self._close_mixed()

    def _add_mixed(self, remainder: Piece) -> None:
        while len(remainder.ids):
            piece, remainder = remainder.split(self._mixed_room)
            self._mixed.append(piece)
            self._mixed_room -= len(piece.ids)
            if not self._mixed_room:
                self._close_mixed()

    def _close_mixed(self) -> None:
        self.closed.append((None, self._mixed))
        self._mixed, self._mixed_room = [], self._packing.capacity


def pack_documents(
    docs: DataFrame,
    packing: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``size_class``, ``n_tokens``, ``ids``, ``pieces``.

    Each document's token ids are followed by ``end_id``; a null or empty text yields only
    ``end_id``. Every row is packed, including duplicates and rows with a null ``doc_id``, and each
    token belongs to exactly one piece. ``ids`` holds unpadded little-endian unsigned 32-bit
    integers. Invalid UTF-8 bytes are decoded as the replacement character.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text")
    # Sort deterministically so that a retried task produces the same sequences.
    sorted_texts = texts.sortWithinPartitions(*identity())
    sequences = tasks.map_partitions(
        sorted_texts, partial(_pack_partition, packing, tokenizer), _SEQUENCE_SCHEMA
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its token ``ids`` and their checksum.

    ``start`` is the piece's token offset in its document, and ``offset`` is that in its sequence.
    """
    piece_ids_sql = (
        f"substring(ids, int(offset) * {ID_BYTES} + 1, int(length) * {ID_BYTES})"
    )
    pieces = sequences.select("sequence_id", "size_class", "ids", F.inline("pieces"))
    return pieces.withColumn("ids", F.expr(piece_ids_sql)).select(
        *("doc_id", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "size_class", "ids"),
    )


def _pack_partition(
    packing: PackingConfig, tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    packer = HarmonicPacker(packing)
    end_token = np.array([packing.end_id], "<u4")
    for docs in tasks.iter_text_chunks(batches, tasks.LARGE_CHUNK_BYTES):
        encoded = get_encoder(tokenizer.value).encode(to_utf8_bytes(docs["text"]))
        for doc_id, ids in zip(docs["doc_id"].to_pylist(), encoded.ids_by_text()):
            packer.add(
                Piece(
                    doc_id,
                    len(ids) + 1,
                    0,
                    np.concatenate((ids, end_token), dtype="<u4"),
                )
            )
        yield _flush_closed_sequences(packer)
    packer.finish()
    yield _flush_closed_sequences(packer)


def _flush_closed_sequences(packer: HarmonicPacker) -> tasks.Columns:
    columns: dict[str, list] = {
        "size_class": [],
        "n_tokens": [],
        "ids": [],
        "pieces": [],
    }
    while packer.closed:
        size_class, pieces = packer.closed.popleft()
        offsets = list(accumulate((len(piece.ids) for piece in pieces), initial=0))
        columns["size_class"].append(size_class)
        columns["n_tokens"].append(offsets[-1])
        columns["ids"].append(b"".join(piece.ids for piece in pieces))
        columns["pieces"].append(
            [
                (p.doc_id, p.start, len(p.ids), p.doc_tokens, offset)
                for p, offset in zip(pieces, offsets)
            ]
        )
    return columns
