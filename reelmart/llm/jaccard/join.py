"""Find similar document pairs and group them into connected components.

Exact duplicates share one *node*. The pigeonhole filters have no false negatives, and every link
is verified against the actual words.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.core import tasks
from reelmart.llm.core.documents import (
    IDENTITY_COLUMNS,
    identity,
    unwrap_rows,
    exclude_documents,
    wrap_rows,
)
from reelmart.llm.jaccard.components import find_connected_components
from reelmart.llm.jaccard.crowds import PrefixIndex
from reelmart.llm.jaccard.index import SegmentIndex
from reelmart.llm.jaccard.nodes import TextNodes
from reelmart.llm.jaccard.screening import suspects
from reelmart.llm.jaccard.segments import SimilarityConfig
from reelmart.llm.jaccard.verification import verified_links
from reelmart.scaling.joins import join_sized_lookup, join_lookup
from reelmart.scaling.ranking import first_per_group
from reelmart.sources.scratch import ScratchTable, materialize

# A set is crowded if its posting lists contain more other sets than this. Affects performance only.
CROWD = 64


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and each row's ``node`` and ``n_shingles``.

    Pairs are (``node``, ``other``, ``n_shared``, ``n_union``). Their number is quadratic in the size
    of a near-duplicate group; :func:`find_similarity_groups` finds groups without enumerating them.
    """
    with _build_candidate_index(docs, similarity) as (members_df, texts_df, index):
        links = verified_links(
            index.candidates(index.lookups.rows), texts_df, similarity
        )
    return links.rows, members_df.select("doc_id", "node", "n_shingles")


def find_similarity_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_rows`` for each row.

    ``component_id`` is the smallest id in the row's connected component, including its own; it is
    null only if all those ids are null. A row without words forms a singleton group.
    """
    labelled_df = _assign_components(docs, similarity)
    return labelled_df.select("doc_id", "n_shingles", "component_id", "component_rows")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest id, per :func:`find_similarity_groups` group."""
    groups_df = materialize(
        _assign_components(docs, similarity).filter("component_rows > 1")
    )
    is_first = F.struct(*IDENTITY_COLUMNS) == F.col("first")
    tied_keys = ScratchTable(
        groups_df.filter(is_first).groupBy(IDENTITY_COLUMNS).count().filter("count > 1")
    )
    duplicates_df = groups_df.filter(~is_first).select(IDENTITY_COLUMNS)
    deduplicated_df = exclude_documents(
        docs, duplicates_df.union(tied_keys.rows.select(IDENTITY_COLUMNS))
    )
    if not tied_keys.size:
        return deduplicated_df
    tied_df = join_sized_lookup(
        wrap_rows(docs, *identity()),
        tied_keys.rows,
        tied_keys.size,
        IDENTITY_COLUMNS,
        "semi",
    )
    return deduplicated_df.union(
        unwrap_rows(
            first_per_group(tied_df, IDENTITY_COLUMNS, [F.xxhash64(F.to_json("row"))])
        )
    )


@contextmanager
def _build_candidate_index(
    docs: DataFrame, similarity: SimilarityConfig
) -> Iterator[tuple[DataFrame, DataFrame, SegmentIndex]]:
    """Yield each row's node and shingle count, the candidate texts, and their index.

    The candidate texts and index are discarded when the context exits.
    """
    with tasks.shuffle_cleanup(docs.sparkSession):
        nodes = TextNodes(docs, similarity)
        candidates = ScratchTable(suspects(nodes.texts, nodes.shingles, similarity))
        candidate_texts_df = join_sized_lookup(
            nodes.texts, candidates.rows, candidates.size, "node", "semi"
        )
        unique_texts = ScratchTable(candidate_texts_df.dropDuplicates(["node"]))
        index = SegmentIndex(unique_texts.rows, similarity)
        yield nodes.members, unique_texts.rows, index
    for resource in (candidates, unique_texts, index):
        resource.discard()


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with _build_candidate_index(docs, similarity) as (members_df, texts_df, index):
        labels_df = _find_components(texts_df, index, similarity)
    labelled_df = join_lookup(members_df, labels_df, "node", "left").withColumn(
        "component", F.expr("if(n_shingles > 0, nvl(component, node), NULL)")
    )
    components_df = labelled_df.groupBy("component").agg(
        F.min("doc_id").alias("first_id"),
        F.min(F.struct(*IDENTITY_COLUMNS)).alias("first"),
        F.count("*").alias("component_rows"),
    )
    return join_lookup(labelled_df, components_df, "component", "left").withColumns(
        {
            "component_id": F.coalesce("first_id", "doc_id"),
            "component_rows": F.coalesce("component_rows", F.lit(1)),
        }
    )


def _find_components(
    texts_df: DataFrame, index: SegmentIndex, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of every linked node.

    A set with short posting lists finds all its matches, crowded or not, in the segment index.
    Only links between two crowded sets need the prefix index.
    """
    lookups_df = index.lookups.rows
    pairs_df = index.candidates(lookups_df.filter(f"crowding <= {CROWD}"))
    prefix_index = None
    if index.lookups.figures["crowding"] > CROWD:
        crowded_df = (
            lookups_df.filter(f"crowding > {CROWD}").select("node", "size").distinct()
        )
        crowded_nodes = ScratchTable(crowded_df, shingles="sum(size)")
        crowded_texts_df = join_sized_lookup(
            texts_df, crowded_nodes.rows, crowded_nodes.size, "node", "semi"
        )
        prefix_index = PrefixIndex(
            crowded_texts_df, crowded_nodes.figures["shingles"], similarity
        )
        crowded_nodes.discard()
        pairs_df = pairs_df.union(prefix_index.delegates())
    links = verified_links(pairs_df, texts_df, similarity)
    labels = find_connected_components(links.rows)
    scratch_tables = [links]
    if prefix_index:
        extra_links = verified_links(
            prefix_index.strangers(labels.rows), texts_df, similarity
        )
        scratch_tables += [prefix_index.rarest, extra_links, labels]
        labels = find_connected_components(links.rows.union(extra_links.rows))
    for table in scratch_tables:
        table.discard()
    return labels.rows
