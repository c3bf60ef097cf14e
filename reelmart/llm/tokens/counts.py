"""Token counts that are updated incrementally on edits, without re-encoding whole documents.

Each document stores a segment tree whose leaves are short runs of pre-tokens. Character sums locate
the leaves an edit affects. Only those are re-encoded, and the root holds the updated count.
"""

from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.core import tasks
from reelmart.llm.core.documents import unwrap_rows, wrap_rows
from reelmart.llm.core.words import to_utf8_bytes
from reelmart.llm.tokens.encoding import get_encoder, broadcast_tokenizer
from reelmart.llm.tokens.segment_tree import CHARS, SegmentTree
from reelmart.scaling.joins import join_lookup
from reelmart.scaling.running import split_skewed_groups, with_running_columns
from reelmart.sources.scratch import ScratchTable

LEAF_PRE_TOKENS = 16
# If an edit would grow its leaves beyond this size, new leaves are added instead.
MAX_LEAF_PRE_TOKENS = 4 * LEAF_PRE_TOKENS

_EDIT_COLUMNS = ["edit_id", "start", "length", "replacement"]


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` required by :func:`apply_edits` to each document.

    The result can be persisted. No special tokens are added, so a null or empty text has zero
    tokens. Invalid UTF-8 bytes are decoded as the replacement character.
    """
    build_trees = partial(
        _build_trees, broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    )
    schema = "n_tokens bigint, token_tree binary"
    count_udf = tasks.make_chunked_udf(
        docs.sparkSession, build_trees, schema, tasks.LARGE_CHUNK_BYTES
    )
    rows = wrap_rows(docs, count_udf(F.make_valid_utf8("text")).alias("counted"))
    return unwrap_rows(
        rows, **{name: F.col("counted")[name] for name in ("n_tokens", "token_tree")}
    )


def apply_edits(
    counted_docs: DataFrame,
    edits: DataFrame,
    tokenizer_path: str | None = None,
    edits_per_pass: int = 100_000,
) -> DataFrame:
    """Apply edits to the output of :func:`count_tokens`, adding ``n_edits`` and ``n_reencoded_chars``.

    Updates ``text``, ``n_tokens`` and ``token_tree``; the tokenizer must match the one used for
    counting. An edit (``doc_id``, ``edit_id``, ``start``, ``length``, ``replacement``) replaces
    ``length`` code points at the 0-based offset ``start``. A document's edits are sorted by these
    columns and applied to every row with its id, each on the result of the previous edit.

    Ranges are clamped to the text. A null length or replacement is treated as empty, edits without
    a document or a start are ignored, and identical edits are deduplicated. Documents with more
    than ``edits_per_pass`` edits take multiple passes, which bounds the edits a task holds at once.
    """
    spark = counted_docs.sparkSession
    edit_log = (
        edits.dropna(subset=["doc_id", "start"])
        .fillna({"length": 0, "replacement": ""})
        .withColumn("replacement", F.make_valid_utf8("replacement"))
        .select("doc_id", *_EDIT_COLUMNS)
        .distinct()
    )
    blocks = split_skewed_groups(edit_log, ["doc_id"], _EDIT_COLUMNS)
    numbered = with_running_columns(
        blocks, ["doc_id"], _EDIT_COLUMNS, totals={"number": F.lit(1)}
    )
    batches = ScratchTable(
        numbered.groupBy(
            "doc_id", F.expr(f"(number - 1) DIV {edits_per_pass:d} AS turn")
        ).agg(
            F.sort_array(F.collect_list(F.struct("number", *_EDIT_COLUMNS[1:]))).alias(
                "edits"
            )
        ),
        last_turn="nvl(max(turn), 0)",
    )
    schema = "text string, token_tree binary, n_tokens bigint, n_reencoded_chars bigint"
    edit_texts = partial(_edit_texts, broadcast_tokenizer(spark, tokenizer_path))
    edit_udf = tasks.make_chunked_udf(
        spark, edit_texts, schema, tasks.LARGE_CHUNK_BYTES
    )

    zero, checkpoint = F.lit(0).cast("bigint"), None
    docs = counted_docs.withColumns({"n_edits": zero, "n_reencoded_chars": zero})
    for pass_index in range(batches.figures["last_turn"] + 1):
        if pass_index:
            previous_checkpoint = checkpoint
            checkpoint = ScratchTable(docs)
            docs = checkpoint.rows
            if previous_checkpoint:
                previous_checkpoint.discard()
        pass_edits = batches.rows.filter(f"turn = {pass_index}").drop("turn")
        rows = join_lookup(
            wrap_rows(docs, F.col("doc_id")), pass_edits, "doc_id", "left"
        )
        text = F.when(F.col("edits").isNotNull(), F.make_valid_utf8("row.text"))
        docs = unwrap_rows(
            rows.withColumn("new", edit_udf(text, "row.token_tree", "edits")),
            **{
                c: F.coalesce(f"new.{c}", f"row.{c}")
                for c in ("text", "token_tree", "n_tokens")
            },
            n_edits=F.expr("row.n_edits + nvl(array_size(edits), 0)"),
            n_reencoded_chars=F.expr(
                "row.n_reencoded_chars + nvl(new.n_reencoded_chars, 0)"
            ),
        )
    return docs


@dataclass
class _EditBuffer:
    """A document being edited. Leaves in ``stale`` have correct lengths but no token counts yet."""

    text: str
    tree: SegmentTree
    stale: set[int]

    def edit(self, start: int, length: int, replacement: str) -> None:
        start, end = (
            min(max(pos, 0), len(self.text)) for pos in (start, start + max(length, 0))
        )
        # One character of context per side keeps the outer boundaries between unedited characters.
        first_leaf = self.tree.leaf_at(start - 1)
        last_leaf = self.tree.leaf_at(end)
        affected = self.tree.leaves[first_leaf : last_leaf + 1]
        merged = np.zeros_like(affected)
        merged[0, CHARS] = affected[:, CHARS].sum() + len(replacement) - (end - start)
        self.tree.replace(first_leaf, merged)
        self.stale.update(range(first_leaf, last_leaf + 1))
        self.text = self.text[:start] + replacement + self.text[end:]

    def stale_regions(self) -> list[tuple[range, str]]:
        """Return each contiguous run of stale leaves with its text, in reverse order."""
        regions = []
        for _, run in groupby(
            enumerate(sorted(self.stale)), lambda pair: pair[1] - pair[0]
        ):
            leaf_indices = [leaf for _, leaf in run]
            leaf_range = range(leaf_indices[0], leaf_indices[-1] + 1)
            start = self.tree.chars_before(leaf_range.start)
            num_chars = self.tree.leaves[
                leaf_range.start : leaf_range.stop, CHARS
            ].sum()
            regions.append((leaf_range, self.text[start : start + num_chars]))
        return regions[::-1]

    def renew(self, leaf_range: range, prefix_sums: np.ndarray) -> None:
        """Redistribute a region's pre-tokens across its leaves. Only later leaves may shift."""
        if len(prefix_sums) - 1 <= len(leaf_range) * MAX_LEAF_PRE_TOKENS:
            self.tree.replace(
                leaf_range.start, _split_into_leaves(prefix_sums, len(leaf_range))
            )
        else:
            before = self.tree.leaves[: leaf_range.start]
            after = self.tree.leaves[leaf_range.stop :]
            parts = before, _split_into_leaves(prefix_sums), after[after[:, CHARS] > 0]
            self.tree = SegmentTree.over(np.concatenate(parts))


def _cumulative_counts(tokenizer: Broadcast, texts: list[bytes]) -> list[np.ndarray]:
    """Return the cumulative character and token counts at each text's pre-token boundaries."""
    encoded = get_encoder(tokenizer.value).encode(texts)
    prefix_sums = np.column_stack([encoded.char_offsets(), encoded.token_offsets])
    return [
        prefix_sums[first : last + 1]
        for first, last in pairwise(encoded.firsts.tolist())
    ]


def _split_into_leaves(
    prefix_sums: np.ndarray, num_leaves: int | None = None
) -> np.ndarray:
    num_pre_tokens = len(prefix_sums) - 1
    num_leaves = num_leaves or num_pre_tokens // LEAF_PRE_TOKENS + 1
    bounds = prefix_sums[np.arange(num_leaves + 1) * num_pre_tokens // num_leaves]
    return bounds[1:] - bounds[:-1]


def _build_trees(tokenizer: Broadcast, texts: pa.Array) -> tasks.Columns:
    counts = _cumulative_counts(tokenizer, to_utf8_bytes(texts))
    trees = [
        SegmentTree.over(_split_into_leaves(prefix_sums)) for prefix_sums in counts
    ]
    return {
        "n_tokens": [t.tokens for t in trees],
        "token_tree": [t.to_bytes() for t in trees],
    }


def _edit_texts(
    tokenizer: Broadcast, texts: pa.Array, trees: pa.Array, edit_lists: pa.Array
) -> tasks.Columns:
    buffers: list[_EditBuffer | None] = []
    for text, tree, edits in zip(
        texts.to_pylist(), trees.to_pylist(), edit_lists.to_pylist()
    ):
        buffers.append(
            _EditBuffer(text or "", SegmentTree.from_bytes(tree), set())
            if edits
            else None
        )
        for edit in edits or ():
            buffers[-1].edit(edit["start"], edit["length"], edit["replacement"])
    regions = [buffer.stale_regions() if buffer else [] for buffer in buffers]
    counts = iter(
        _cumulative_counts(
            tokenizer, [t.encode() for doc_regions in regions for _, t in doc_regions]
        )
    )
    for buffer, doc_regions in zip(buffers, regions):
        for leaf_range, _ in doc_regions:
            buffer.renew(leaf_range, next(counts))
    return {
        "text": [buffer and buffer.text for buffer in buffers],
        "token_tree": [buffer and buffer.tree.to_bytes() for buffer in buffers],
        "n_tokens": [buffer and buffer.tree.tokens for buffer in buffers],
        "n_reencoded_chars": [
            sum(len(text) for _, text in doc_regions) for doc_regions in regions
        ],
    }
