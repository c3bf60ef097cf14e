"""Detect benchmark contamination in training documents by matching phrases (word n-grams).

Each task splits its documents into shards, builds a word-level FM-index per shard and searches it
for all benchmark phrases. The corpus is never shuffled, and words are compared exactly, not by hash.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.contamination.fm_index import BLANK_SYMBOL, END_SYMBOL, FMIndex
from reelmart.llm.core.arrays import (
    sizes_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from reelmart.llm.core.documents import unwrap_rows, wrap_rows
from reelmart.llm.core.tasks import CHUNK_BYTES, Columns, make_chunked_udf
from reelmart.llm.core.words import SPANS_TYPE, Spans, Words, to_utf8_bytes
from reelmart.sources.scratch import ScratchTable

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_BETWEEN_DOCUMENTS = END_SYMBOL + 1
_FIRST_WORD = END_SYMBOL + 2
_UNKNOWN_WORD = BLANK_SYMBOL - 1
_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>, remains binary"


@dataclass(frozen=True)
class SearchConfig:
    """Phrase length in words, plus size limits that bound memory without affecting results.

    A benchmark larger than ``block_bytes`` is broadcast in blocks, with one corpus pass per block.
    """

    phrase_words: int = 10
    shard_bytes: int = 2 * CHUNK_BYTES
    block_bytes: int = 8 << 20


@dataclass(frozen=True)
class Phrases:
    """Distinct benchmark phrases as rows of word ids, with a phrase-to-items inverted index."""

    vocabulary: pa.Array
    patterns: np.ndarray
    item_ids: pa.Array
    holder_offsets: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> "Phrases":
        """Index each item's word n-grams. An item shorter than ``ngram_size`` forms one phrase."""
        words = Words(to_utf8_bytes(items["text"]), SEPARATORS, fold_case=True)
        word_ids, vocabulary = words.numbered()
        padded_ids, starts, ngram_counts = words.phrases(
            word_ids, ngram_size, BLANK_SYMBOL
        )
        ngrams = padded_ids[starts[:, None] + np.arange(ngram_size)]
        patterns, pattern_indices = np.unique(ngrams, axis=0, return_inverse=True)
        pattern_indices, item_indices = _distinct_pairs(
            pattern_indices, list_parent_indices(ngram_counts)
        )
        item_offsets = sizes_to_offsets(np.bincount(pattern_indices))
        return cls(
            vocabulary,
            patterns,
            items["item_id"].combine_chunks(),
            item_offsets,
            item_indices,
        )

    def items_by_text(
        self, text_indices: np.ndarray, pattern_indices: np.ndarray, texts: int
    ) -> pa.Array:
        """Return, for each text, the ids of the items that contain any of its matched patterns."""
        text_indices, pattern_indices = _distinct_pairs(text_indices, pattern_indices)
        counts = np.diff(self.holder_offsets)[pattern_indices]
        item_indices = self.holders[
            concat_ranges(self.holder_offsets[pattern_indices], counts)
        ]
        text_indices, item_indices = _distinct_pairs(
            np.repeat(text_indices, counts), item_indices
        )
        offsets = sizes_to_offsets(np.bincount(text_indices, minlength=texts)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, self.item_ids.take(item_indices))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``clean_text`` to the documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII case.
    ``hit_spans`` holds the merged word ranges of all phrase matches, ``n_hit`` counts the words in
    them, and ``clean_text`` is the text with them removed. ``item_ids`` holds the distinct ids, as
    sorted strings, of the ``benchmark`` items (``item_id``, ``text``) with a phrase in the document.
    Items without words match nothing; items with a null id match but are not listed.
    """
    return unwrap_rows(
        _search_documents(docs, benchmark, config),
        **{name: F.col("found")[name] for name in ("n_words", "n_hit", "hit_spans")},
        item_ids=F.sort_array(F.array_compact("item_ids")),
        clean_text=F.coalesce(F.col("found.remains").cast("string"), "row.text"),
    )


def filter_uncontaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the documents in which :func:`find_contamination` finds no match, unchanged."""
    return unwrap_rows(
        _search_documents(docs, benchmark, config).filter("found.n_hit = 0")
    )


def _search_documents(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> DataFrame:
    spark = docs.sparkSession
    items = benchmark.selectExpr("string(item_id) AS item_id", "text").dropna(
        subset="text"
    )
    items = items.distinct()
    total_bytes = items.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)))"
    ).first()[0]
    num_blocks = (total_bytes or 0) // config.block_bytes + 1
    rows = wrap_rows(
        docs,
        F.struct(F.array().cast(SPANS_TYPE).alias("hit_spans")).alias("found"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    checkpoint = None
    for block in range(num_blocks):
        block_items = items.filter(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}"
        ).toArrow()
        phrases = spark.sparkContext.broadcast(
            Phrases.of(block_items, config.phrase_words)
        )
        search_udf = make_chunked_udf(
            spark, partial(_search_shard, phrases), _RESULT_SCHEMA, config.shard_bytes
        )
        rows = rows.withColumn("found", search_udf("row.text", "found.hit_spans"))
        rows = rows.withColumn("item_ids", F.array_union("item_ids", "found.item_ids"))
        if block + 1 < num_blocks:
            previous_checkpoint = checkpoint
            checkpoint = ScratchTable(rows)
            rows = checkpoint.rows
            phrases.destroy()
            if previous_checkpoint:
                previous_checkpoint.discard()
    return rows


def _search_shard(
    block: Broadcast, texts: pa.Array, earlier_spans: pa.Array
) -> Columns:
    phrases: Phrases = block.value
    words = Words(to_utf8_bytes(texts), SEPARATORS, fold_case=True)
    word_ids, vocabulary = words.numbered()
    symbols = np.insert(word_ids + _FIRST_WORD, words.firsts[1:], _BETWEEN_DOCUMENTS)
    symbols[-1] = END_SYMBOL

    shard_symbols = pc.add(pc.index_in(phrases.vocabulary, vocabulary), _FIRST_WORD)
    symbol_lookup = np.append(
        shard_symbols.fill_null(_UNKNOWN_WORD), BLANK_SYMBOL
    ).astype(np.int32)
    patterns = symbol_lookup[phrases.patterns]
    candidates = np.flatnonzero((patterns != _UNKNOWN_WORD).all(axis=1))
    matched, positions = FMIndex(symbols).occurrences(patterns[candidates])
    matched = candidates[matched]

    text_offsets = words.firsts + np.arange(len(words.firsts))
    text_indices = np.searchsorted(text_offsets, positions, "right") - 1
    starts = positions - text_offsets[text_indices]
    hits = Spans(
        text_indices, starts, starts + (patterns[matched] != BLANK_SYMBOL).sum(axis=1)
    )
    spans = (hits + Spans.from_arrow(earlier_spans)).merged()
    return {
        "n_words": words.counts,
        "n_hit": spans.covered(len(texts)),
        "hit_spans": spans.to_arrow(len(texts)),
        "item_ids": phrases.items_by_text(text_indices, matched, len(texts)),
        "remains": words.without(spans),
    }


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)
