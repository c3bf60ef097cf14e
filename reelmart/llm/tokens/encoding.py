"""Batch byte-level BPE encoding that encodes each distinct word only once.

A byte-level BPE tokenizer never merges across the start of a whitespace run. Splitting there yields
*pre-tokens*, each a word with its leading whitespace, whose token ids are independent of the
surrounding text.
"""

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelmart.llm.core.arrays import sizes_to_offsets
from reelmart.llm.core.words import to_binary_array

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Approximate size limit, in bytes, for the pre-tokens whose ids a worker caches.
MEMORY_BYTES = 8 << 20
_PRE_TOKENS_PER_CALL = 256


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Validate and broadcast a byte-level BPE definition, read from ``$TOKENIZER_DIR`` by default."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = file.read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if pre_tokenizer.get("type") != "ByteLevel" or not is_plain or config["normalizer"]:
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(definition)


@dataclass(frozen=True)
class EncodedBatch:
    """Concatenated pre-token bytes and ids for a batch; ``firsts`` indexes each text's first pre-token."""

    data: bytes
    firsts: np.ndarray
    byte_offsets: np.ndarray
    token_offsets: np.ndarray
    ids: np.ndarray

    def ids_by_text(self) -> list[np.ndarray]:
        """Return the token ids of each text."""
        return [
            self.ids[start:end]
            for start, end in pairwise(self.token_offsets[self.firsts].tolist())
        ]

    def char_offsets(self) -> np.ndarray:
        """Return ``byte_offsets`` converted to code point offsets."""
        continuations = np.flatnonzero(np.frombuffer(self.data, np.uint8) >> 6 == 0b10)
        return self.byte_offsets - np.searchsorted(continuations, self.byte_offsets)


class Encoder:
    """Caching encoder that matches ``Tokenizer.encode``, treating special tokens as plain text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in vocab])
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: Sequence[bytes]) -> EncodedBatch:
        """Encode a batch of texts, which must be valid UTF-8."""
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        split_mask = _find_safe_split_points(data)
        split_mask[text_offsets] = True
        offsets = np.flatnonzero(split_mask)
        num_cached = len(self._known)
        dict_encoded = pa.concat_arrays(
            [self._known, to_binary_array(data, offsets)]
        ).dictionary_encode()
        new_ids = self._ids_of(dict_encoded.dictionary[num_cached:].to_pylist())
        id_lists = pa.concat_arrays([self._known_ids, new_ids])
        if dict_encoded.dictionary.nbytes <= MEMORY_BYTES:
            self._known, self._known_ids = dict_encoded.dictionary, id_lists
        ids = id_lists.take(dict_encoded.indices[num_cached:])
        first_indices = np.searchsorted(offsets, text_offsets)
        return EncodedBatch(
            data, first_indices, offsets, ids.offsets.to_numpy(), ids.values.to_numpy()
        )

    def _ids_of(self, pre_tokens: list[bytes]) -> pa.Array:
        """Return each pre-token's ids, batching tokenizer calls where pre-tokens cannot merge."""
        data = b"".join(pre_tokens)
        offsets = sizes_to_offsets([len(pre_token) for pre_token in pre_tokens])
        is_batch_boundary = ~_find_safe_split_points(data)[offsets]
        is_batch_boundary[::_PRE_TOKENS_PER_CALL] = True
        ids: list[int] = []
        for start, end in pairwise(offsets[is_batch_boundary].tolist()):
            text = data[start:end].decode()
            ids += self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        flat_ids = np.array(ids, np.uint32)
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[flat_ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, flat_ids)


@lru_cache(maxsize=1)
def get_encoder(definition: str) -> Encoder:
    """Return this worker's encoder, cached across tasks and single-threaded as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _find_safe_split_points(data: bytes) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` marking ASCII whitespace after a visible character.

    Non-ASCII whitespace has lead byte C2, E1, E2 or E3, so no split follows characters led by those.
    """
    padded = np.frombuffer(b"   " + data + b"x", np.uint8)
    is_space = (padded == 0x20) | (padded - np.uint8(0x09) <= 0x0D - 0x09)
    after_visible = (
        (padded[2:-1] > 0x20)
        & (padded[1:-2] != 0xC2)
        & (padded[:-3] - np.uint8(0xE1) > 2)
    )
    return is_space[3:] & after_visible
