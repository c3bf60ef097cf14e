"""Substring deduplication: remove passages that already occur earlier in the corpus."""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.core import arrays, tasks
from reelmart.llm.core.documents import (
    IDENTITY_COLUMNS,
    identity,
    unwrap_rows,
    wrap_rows,
)
from reelmart.llm.core.words import SPANS_TYPE, Spans, Words, to_utf8_bytes
from reelmart.llm.substrings.suffix_tree import LEAF_DTYPE, SuffixTree, plan_groups
from reelmart.scaling.joins import join_lookup
from reelmart.sources.scratch import ScratchTable, materialize

_POSITION_DTYPE = np.dtype(
    [("start", "<i4"), ("id_order", "<i8"), ("text_hash", "<i8")]
)


@dataclass(frozen=True)
class RepeatConfig:
    """Minimum repeat length, plus resource limits that do not affect the result.

    A task holds about ``group_leaves`` suffixes at a time, at roughly 100 bytes each. At most about
    two million groups can be planned, so a corpus of over three trillion words needs larger groups.
    Groups are built in ``waves``; each rescans the corpus but needs only its share of shuffle space.
    """

    min_words: int = 20
    group_leaves: int = 1_500_000
    waves: int = 3


def find_maximal_repeats(
    docs: DataFrame, config: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return the merged word ``spans`` of each document with repeats, keyed by document identity.

    Full-depth suffix tree nodes give every position where an earlier passage occurs again.
    Consecutive positions merge into one longer repeat, making it maximal in both directions.
    """
    spark = docs.sparkSession
    tree = SuffixTree(config.min_words)
    texts = docs.select(*identity(), "text")
    with tasks.shuffle_cleanup(spark):
        groups = plan_groups(texts, tree, config.group_leaves)
        groups_bc = spark.sparkContext.broadcast(groups)
        wave_bounds = {
            groups.count * wave // config.waves for wave in range(config.waves + 1)
        }
        wave_tables = []
        for wave in (range(*bounds) for bounds in pairwise(sorted(wave_bounds))):
            emit_leaves = partial(_emit_leaves, tree, groups_bc, wave)
            find_repeats = partial(_find_later_occurrences, tree, groups.count)
            leaves = tasks.map_chunks(
                texts, emit_leaves, tasks.PACKED_RECORDS_SCHEMA, tasks.LARGE_CHUNK_BYTES
            )
            wave_repeats = tasks.map_groups(
                leaves, len(wave), LEAF_DTYPE, find_repeats, tasks.PACKED_RECORDS_SCHEMA
            )
            wave_tables.append(ScratchTable(wave_repeats))
        groups_bc.destroy()
        positions = reduce(DataFrame.union, [table.rows for table in wave_tables])
        schema = f"id_order bigint, text_hash bigint, spans {SPANS_TYPE}"
        merge_spans = partial(_merge_repeat_spans, config.min_words)
        spans = materialize(
            tasks.map_groups(
                positions, groups.count, _POSITION_DTYPE, merge_spans, schema
            )
        )
    for table in wave_tables:
        table.discard()
    return spans


def mark_repeats(docs: DataFrame, config: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text`` to each document.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of ``min_words`` consecutive words that also start earlier, either in a document with a
    smaller id or in the same document. Matching uses only the input, not the text left after
    removal. Ties on id are broken by text hash. Texts without repeats are unchanged.
    """
    return unwrap_rows(
        _with_repeats_removed(docs, config),
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
        removed_spans=F.coalesce("spans", F.array()),
        kept_text=F.col("kept_text"),
    )


def remove_repeats(docs: DataFrame, config: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Replace ``text`` with the text :func:`mark_repeats` keeps, dropping fully removed documents.

    If an ``n_chars`` column exists, it is recomputed for the texts that change.
    """
    rows = _with_repeats_removed(docs, config).filter(
        "cut.n_removed = 0 OR cut.n_removed < cut.n_words"
    )
    updated_cols = {"text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_cols["n_chars"] = F.nvl2("spans", length, "row.n_chars")
    return unwrap_rows(rows, **updated_cols)


def _with_repeats_removed(docs: DataFrame, config: RepeatConfig) -> DataFrame:
    rows = join_lookup(
        wrap_rows(docs, *identity()),
        find_maximal_repeats(docs, config),
        IDENTITY_COLUMNS,
        "left",
    )
    schema = "n_words bigint, n_removed bigint, remains binary"
    remove_spans_udf = tasks.make_chunked_udf(docs.sparkSession, _remove_spans, schema)
    return rows.withColumn("cut", remove_spans_udf("row.text", "spans")).withColumn(
        "kept_text", F.coalesce(F.col("cut.remains").cast("string"), "row.text")
    )


def _emit_leaves(
    tree: SuffixTree, groups: Broadcast, wave: range, docs: pa.RecordBatch
) -> tasks.Columns:
    """Route each suffix to its subtree, unless it is already a repeat within this chunk.

    Known repeats are partitioned by document instead, so frequent passages do not cause skew.
    """
    leaves = tree.leaves(docs, *groups.value.path_range(wave))
    repeat_indices, duplicate_indices = tree.occurrences(leaves)
    leaves["is_repeat"][repeat_indices] = True
    target_groups = groups.value.group_of(leaves["path"]) - wave.start
    target_groups[repeat_indices] = _document_group(
        leaves.take(repeat_indices), len(wave)
    )
    emit_indices = np.delete(np.arange(len(leaves)), duplicate_indices)
    return tasks.pack_records(leaves.take(emit_indices), target_groups[emit_indices])


def _find_later_occurrences(
    tree: SuffixTree, groups: int, leaves: np.ndarray
) -> tasks.Columns:
    is_repeat = leaves["is_repeat"].copy()
    repeat_indices, _ = tree.occurrences(leaves)
    is_repeat[repeat_indices] = True
    positions = leaves.compress(is_repeat)[list(_POSITION_DTYPE.names)].astype(
        _POSITION_DTYPE
    )
    return tasks.pack_records(positions, _document_group(positions, groups))


def _document_group(records: np.ndarray, groups: int) -> np.ndarray:
    return arrays.mix64(records["id_order"] ^ records["text_hash"]) % groups


def _merge_repeat_spans(min_words: int, positions: np.ndarray) -> tasks.Columns:
    positions = positions.take(
        np.lexsort([positions[name] for name in IDENTITY_COLUMNS])
    )
    is_new_doc = arrays.run_start_mask(*(positions[name] for name in IDENTITY_COLUMNS))
    spans = Spans(
        np.cumsum(is_new_doc) - 1, positions["start"], positions["start"] + min_words
    )
    doc_keys = {name: positions[name][is_new_doc] for name in IDENTITY_COLUMNS}
    return doc_keys | {"spans": spans.merged().to_arrow(is_new_doc.sum())}


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> tasks.Columns:
    words = Words(to_utf8_bytes(texts))
    spans = Spans.from_arrow(span_lists)
    removed_counts = spans.covered(len(texts))
    return {
        "n_words": words.counts,
        "n_removed": removed_counts,
        "remains": words.without(spans),
    }
