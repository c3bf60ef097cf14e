"""Test substring deduplication against a reference that tracks all previously seen n-grams."""

import hashlib
import random

import numpy as np
import pytest

from reelmart.llm import queries
from reelmart.llm.core.documents import identity
from reelmart.llm.substrings import repeats, suffix_tree
from tests.llm import corpus
from tests.support import make_df, collect_rows, get_sample_dir


def reference_retained_words(rows, ngram_size):
    seen, results = set(), {}
    for row in corpus.sort_rows(set(rows)):
        words, removed = corpus.split_words(row[1]), set()
        for start, ngram in enumerate(corpus.word_ngrams(words, ngram_size)):
            if ngram in seen:
                removed.update(range(start, start + ngram_size))
            seen.add(ngram)
        results[row] = (
            len(words),
            len(removed),
            [w for pos, w in enumerate(words) if pos not in removed],
        )
    return [(row[0], *results[row]) for row in rows]


def assert_matches_reference(spark, rows, config):
    marked = repeats.mark_repeats(corpus.documents(spark, rows), config)
    actual = collect_rows(marked, "doc_id", "n_words", "n_removed", "kept_text")
    actual = [(*row[:3], corpus.split_words(row[3])) for row in actual]
    assert corpus.sort_rows(actual) == corpus.sort_rows(
        reference_retained_words(rows, config.min_words)
    )


def test_sample_matches_reference(spark):
    rows = corpus.read_sample_rows("documents", "doc_id", "text")
    expected = [
        (*row[:3], hashlib.sha256(" ".join(row[3]).encode()).hexdigest())
        for row in reference_retained_words(rows, 20)
    ]
    assert collect_rows(
        queries.repeated_passages(spark, get_sample_dir("odd"))
    ) == corpus.sort_rows(expected)


def test_edge_cases_and_passages_near_min_length(spark):
    passage = corpus.split_words(corpus.prose(10, 21))
    rows = [(n, f"before{n} {' '.join(passage[:n])} after{n}") for n in (21, 20, 19)]
    assert_matches_reference(
        spark, rows + corpus.make_edge_case_documents(), repeats.RepeatConfig()
    )


@pytest.mark.parametrize("min_words", [1, 7, 33])
def test_matches_reference_with_small_groups_and_vocabulary(spark, min_words):
    rng = random.Random(min_words)
    frequent_passage = corpus.prose(0, 50)
    rows = [
        (
            n,
            corpus.prose(n, rng.randrange(120), vocabulary=3)
            + f" {frequent_passage} end{n}" * (n % 3 == 0),
        )
        for n in rng.sample(range(1000), 90)
    ]
    assert_matches_reference(
        spark, rows, repeats.RepeatConfig(min_words, group_leaves=500, waves=2)
    )


def test_extends_frequent_prefixes_until_groups_are_balanced(spark):
    common_prefix = corpus.prose(1, 19)
    rows = [(n, f"{common_prefix} last{n}") for n in range(4000)]
    rows += [(n, corpus.prose(n, 119)) for n in range(4000, 4080)]
    docs = corpus.documents(spark, rows).select(*identity(), "text")
    tree = suffix_tree.SuffixTree(20)
    groups = suffix_tree.plan_groups(docs, tree, group_leaves=600)
    leaves = tree.leaves(docs.toArrow().combine_chunks().to_batches()[0])
    assert np.bincount(groups.group_of(leaves["path"])).max() <= 600 * 1.25


def test_removal_preserves_whitespace_and_drops_emptied_documents(spark):
    rows = [
        (1, " a b\tc \n", 8),
        (2, "x\n\ty a b c  z\n", 14),
        (3, "a  b  c", 7),
        (4, "é a b c\n", 8),
        (5, None, None),
    ]
    docs = make_df(spark, "doc_id bigint, text string, n_chars bigint", rows)
    result = repeats.remove_repeats(docs, repeats.RepeatConfig(min_words=3, waves=1))
    assert collect_rows(result) == [rows[0], (2, "x\n\ty z\n", 7), (4, "é", 1), rows[4]]


def test_empty_input(spark):
    assert repeats.remove_repeats(corpus.documents(spark, [])).count() == 0
