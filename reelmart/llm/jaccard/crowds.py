"""Candidate pairs for *crowded* sets: those that probe long posting lists in the segment index.

These form large near-duplicate groups with too many pairs to enumerate. Each set is first compared
with a few representative sets, which connects most of a group. The remaining links are found
exactly by prefix filtering: segments are refined to single shingles, rarest first, and by the same
pigeonhole argument two similar sets share a shingle in their prefixes (Xiao et al., "Efficient
similarity joins for near duplicate detection", 2008). Already connected sets are not compared again.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.core import arrays, tasks
from reelmart.llm.jaccard.segments import SimilarityConfig
from reelmart.scaling.joins import join_lookup
from reelmart.scaling.ranking import top_per_group
from reelmart.sources.scratch import ScratchTable

NUM_REPRESENTATIVES = 3
BLOCK_SHINGLES = 1_000_000

_DOC_FREQUENCY_DTYPE = np.dtype(
    [("shingle", "<i8"), ("block", "<i4"), ("holders", "<i8")]
)
_PREFIX_SCHEMA = (
    "node bigint, size bigint, shingle bigint, left bigint, typicality double"
)


class PrefixIndex:
    """An index of each text's rarest shingles, excluding those that occur in no other text.

    ``left`` is the suffix length starting at a shingle, which bounds the overlap of two sets that
    share no earlier shingle. ``typicality`` increases with a set's similarity to its group centroid.

    The texts, with ``shingles`` shingles in total, are partitioned into blocks. Each block
    pre-aggregates its shingle counts before the shuffle and gets back only the shared shingles.
    """

    def __init__(
        self, texts_df: DataFrame, shingles: int, similarity: SimilarityConfig
    ):
        self._percent = similarity.percent
        num_blocks = tasks.compute_num_tasks(
            texts_df.sparkSession, shingles, BLOCK_SHINGLES
        )
        blocked_df = texts_df.selectExpr(
            f"int(pmod(node, {num_blocks})) AS block", "node", "text"
        )
        emit_counts = partial(_emit_doc_frequencies, similarity, num_blocks)
        counts_df = tasks.map_partitions(
            tasks.repartition_by_group(blocked_df, "block", num_blocks),
            emit_counts,
            tasks.PACKED_RECORDS_SCHEMA,
        )
        schema = "block int, shingle bigint, holders bigint"
        shared_df = tasks.map_groups(
            counts_df, num_blocks, _DOC_FREQUENCY_DTYPE, _filter_shared_shingles, schema
        )

        def select_prefixes(
            block_texts: pa.Table, shared_shingles: pa.Table
        ) -> pa.Table:
            return _select_rarest_shingles(similarity, block_texts, shared_shingles)

        cogrouped = blocked_df.groupBy("block").cogroup(shared_df.groupBy("block"))
        self.rarest = ScratchTable(
            cogrouped.applyInArrow(select_prefixes, _PREFIX_SCHEMA)
        )

    def delegates(self) -> DataFrame:
        """Pair each set with the most frequent representatives of its prefix shingles.

        A shingle's representative is the set with the highest ``typicality`` indexed under it.
        """
        prefixes_df = self.rarest.rows
        representatives_df = prefixes_df.groupBy("shingle").agg(
            F.expr("max(struct(typicality, node, size)) AS best")
        )
        matched_df = join_lookup(prefixes_df, representatives_df, "shingle").filter(
            "best.node != node"
        )
        pairs_df = matched_df.selectExpr(
            "node", "size", "best.node AS other", "best.size AS other_size"
        )
        pair_counts_df = pairs_df.groupBy(pairs_df.columns).count()
        top_pairs_df = top_per_group(
            pair_counts_df, ["node"], [F.desc("count"), "other"], NUM_REPRESENTATIVES
        )
        return top_pairs_df.select(pairs_df.columns)

    def strangers(self, labels_df: DataFrame) -> DataFrame:
        """Return all candidate pairs whose nodes do not share a ``component`` in ``labels_df``.

        Each shingle's postings are grouped by component and size so that a set can prune whole
        groups: its own component, larger sets, and sets too large for its remaining suffix.
        """
        prefixes_df = join_lookup(
            self.rarest.rows, labels_df, "node", "left"
        ).selectExpr(
            "shingle", "nvl(component, node) AS component", "size", "node", "left"
        )
        postings_df = prefixes_df.filter(self._suffices("left", "2L * size")).toDF(
            "shingle", "other_component", "other_size", "other", "other_left"
        )
        group_keys = postings_df.columns[:3]
        size_sum = "(size + other_size)"
        candidate_groups_df = (
            join_lookup(
                prefixes_df, postings_df.select(group_keys).distinct(), "shingle"
            )
            .filter(
                f"component != other_component AND {self._suffices('left', size_sum)}"
            )
            .filter(
                f"other_size <= size AND 100L * other_size >= {self._percent}L * size"
            )
        )
        return (
            join_lookup(candidate_groups_df, postings_df, group_keys)
            .filter(
                f"(other_size < size OR other < node) AND {self._suffices('other_left', size_sum)}"
            )
            .select("node", "size", "other", "other_size")
        )

    def _suffices(self, overlap: str, size_sum: str) -> str:
        return f"{100 + self._percent}L * {overlap} >= {self._percent}L * {size_sum}"


def _emit_doc_frequencies(
    similarity: SimilarityConfig, groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    for chunk in tasks.iter_text_chunks(batches, tasks.LARGE_CHUNK_BYTES):
        for block_id in pc.unique(chunk["block"]).to_pylist():
            texts = chunk["text"].filter(pc.equal(chunk["block"], block_id))
            yield _count_block_doc_frequencies(similarity, groups, block_id, texts)


def _count_block_doc_frequencies(
    similarity: SimilarityConfig, groups: int, block_id: int, texts: pa.Array
) -> tasks.Columns:
    shingles, doc_freqs = np.unique(
        similarity.hashed_sets(texts)[1], return_counts=True
    )
    records = np.empty(len(shingles), _DOC_FREQUENCY_DTYPE)
    records["shingle"], records["block"], records["holders"] = (
        shingles,
        block_id,
        doc_freqs,
    )
    return tasks.pack_records(records, shingles % groups)


def _filter_shared_shingles(records: np.ndarray) -> tasks.Columns:
    unique_shingles, inverse = np.unique(records["shingle"], return_inverse=True)
    records["holders"] = arrays.sum_per_list(
        inverse, records["holders"].copy(), len(unique_shingles)
    )[inverse]
    return {
        name: records[name][records["holders"] > 1]
        for name in _DOC_FREQUENCY_DTYPE.names
    }


def _select_rarest_shingles(
    similarity: SimilarityConfig, texts: pa.Table, shared_shingles: pa.Table
) -> pa.Table:
    sizes, hashes = similarity.hashed_sets(texts["text"])
    text_indices = arrays.list_parent_indices(sizes)
    shingles = hashes.view(np.int64)
    doc_freqs = shared_shingles["holders"].take(
        pc.index_in(shingles, shared_shingles["shingle"])
    )
    doc_freqs = doc_freqs.fill_null(0).to_numpy()
    typicality = arrays.sum_per_list(text_indices, doc_freqs, len(sizes)) / np.sqrt(
        sizes
    )
    suffix_lengths = np.empty_like(text_indices)
    suffix_lengths[np.lexsort((shingles, -doc_freqs, text_indices))] = (
        arrays.concat_ranges(np.ones_like(sizes), sizes)
    )
    in_prefix = (doc_freqs > 0) & (
        100 * suffix_lengths >= similarity.percent * sizes[text_indices]
    )
    text_indices = text_indices[in_prefix]
    return pa.table(
        {
            "node": texts["node"].take(text_indices),
            "size": sizes[text_indices],
            "shingle": shingles[in_prefix],
            "left": suffix_lengths[in_prefix],
            "typicality": typicality[text_indices],
        }
    )
