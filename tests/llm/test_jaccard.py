"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest

from reelmart.llm import queries
from reelmart.llm.core import tasks
from reelmart.llm.core.documents import identity
from reelmart.llm.jaccard import join, nodes
from reelmart.llm.jaccard.components import find_connected_components
from reelmart.llm.jaccard.segments import SimilarityConfig
from tests.llm import corpus
from tests.support import make_df, collect_rows, get_sample_dir


def reference_shingles(text, shingle_size=5):
    words = corpus.split_words(corpus.ascii_lower(text))
    return frozenset(
        corpus.word_ngrams(words, min(shingle_size, len(words))) if words else ()
    )


def reference_similar_pairs(shingle_sets, threshold_pct=80):
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (
                union := len(left) + len(right) - overlap
            ):
                yield a, b, overlap, union


def reference_clusters(rows):
    shingle_sets = [reference_shingles(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b, *_ in reference_similar_pairs(shingle_sets):
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for member in groups[a]:
                groups[member] = groups[a]
    group_doc_ids = [{rows[member][0] for member in group} - {None} for group in groups]
    return corpus.sort_rows(
        (row[0], len(shingles), min(doc_ids, default=None), len(group))
        for row, shingles, doc_ids, group in zip(
            rows, shingle_sets, group_doc_ids, groups
        )
    )


def mutate_text(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [f"new{rng.random()}"] * rng.randrange(2)
    return " ".join(words)


def test_sample_matches_reference(spark):
    rows = corpus.read_sample_rows("documents", "doc_id", "text")
    assert collect_rows(
        queries.near_duplicate_groups(spark, get_sample_dir("odd"))
    ) == reference_clusters(rows)


def make_near_threshold_texts():
    rng, texts = random.Random(1), []
    for size in (*range(1, 30), *range(30, 400, 17)):
        original = corpus.prose(size, size)
        texts += [
            mutate_text(rng, original, rng.randrange(2 + size // 20)) for _ in range(4)
        ]
        texts += [
            " ".join(original.split()[: size * twentieths // 20])
            for twentieths in range(11, 21)
        ]
    return sorted(set(texts))


def test_groups_match_reference_with_low_skew_threshold(spark, monkeypatch):
    monkeypatch.setattr(join, "CROWD", 1)
    monkeypatch.setattr(tasks, "MAX_RECEIVING_TASKS", 3)
    rows = random.Random(3).sample(list(enumerate(make_near_threshold_texts())), 250)
    assert collect_rows(
        join.find_similarity_groups(corpus.documents(spark, rows))
    ) == reference_clusters(rows)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(shingle_words=1, percent=55)]
)
def test_finds_all_similar_pairs_near_threshold(spark, similarity):
    texts = make_near_threshold_texts()
    edges, members = join.find_similar_pairs(
        corpus.documents(spark, enumerate(texts)), similarity
    )
    doc_ids = dict(collect_rows(members, "node", "doc_id"))
    actual = sorted(
        (*sorted((doc_ids[a], doc_ids[b])), *sizes)
        for a, b, *sizes in collect_rows(edges)
    )
    shingle_sets = [
        reference_shingles(text, similarity.shingle_words) for text in texts
    ]
    assert actual == list(reference_similar_pairs(shingle_sets, similarity.percent))
    assert any(
        100 * overlap == similarity.percent * union for *_, overlap, union in actual
    )


def test_large_cluster_and_chain_require_few_comparisons(spark, monkeypatch):
    rng = random.Random(2)
    original = corpus.prose(0, 150)
    texts = [f"{mutate_text(rng, original, 1)} copy{index}" for index in range(600)]
    texts += [mutate_text(rng, original, rng.randrange(12)) for _ in range(400)]
    chain_words = corpus.prose(1, 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 9)]
    rows = list(enumerate(texts))
    candidate_counts = []
    original_verify = join.verified_links

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.distinct().count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(join, "verified_links", count_and_verify)
    assert collect_rows(
        join.find_similarity_groups(corpus.documents(spark, rows))
    ) == reference_clusters(rows)
    assert sum(candidate_counts) < 12 * len(rows)


def test_deduplicates_edge_cases_to_one_row_per_group(spark):
    rows = [
        *corpus.make_edge_case_documents(),
        (1, "ONE"),
        (2, "É b"),
        (3, "é b"),
        (4, "é\tB "),
        (5, ""),
    ]
    docs = corpus.documents(spark, rows)
    expected = reference_clusters(rows)
    assert collect_rows(join.find_similarity_groups(docs)) == expected
    deduplicated = join.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    dropped_ids = {2**63 - 2, 9004, 4}
    expected_rows = {
        row
        for row in rows
        if row[0] not in dropped_ids and (row[0] is not None or not row[1])
    }
    assert collect_rows(deduplicated, "doc_id", "text") == corpus.sort_rows(
        expected_rows
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    id_order, text_hash = identity()
    monkeypatch.setattr(
        nodes, "identity", lambda: [id_order, (text_hash % 9).alias("text_hash")]
    )
    rows = [(n, corpus.prose(n % 12, 80) + " end" * (n // 24)) for n in range(36)]
    rows += [(36, None), (37, "")]
    assert collect_rows(
        join.find_similarity_groups(corpus.documents(spark, rows))
    ) == reference_clusters(rows)


def test_finds_connected_components_across_tasks(spark):
    edges = [(node, node + 1) for node in range(300) if node % 100 != 99]
    edges += [(1000, leaf) for leaf in range(1001, 1100)]
    labels = find_connected_components(
        make_df(spark, "node bigint, other bigint", edges), edges_per_task=100
    )
    actual = collect_rows(labels.rows)
    assert len(actual) == 400 and len({component for _, component in actual}) == 4
    assert all(node // 100 == component // 100 for node, component in actual)


def test_empty_input(spark):
    assert join.drop_near_duplicates(corpus.documents(spark, [])).collect() == []
