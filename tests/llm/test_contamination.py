"""Test the FM-index against a linear scan, and decontamination against an n-gram lookup."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.contamination import fm_index
from reelmart.llm.contamination.search import (
    SearchConfig,
    find_contamination,
    filter_uncontaminated,
)
from tests.llm import corpus
from tests.support import make_df, collect_rows, get_sample_dir

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))


def reference_matches(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := reference_words(text):
            for ngram in corpus.word_ngrams(words, min(10, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words, hit_positions, matched_ids = reference_words(text), set(), set()
        for ngram_size in ngram_sizes:
            for start, ngram in enumerate(corpus.word_ngrams(words, ngram_size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + ngram_size))
                    matched_ids |= item_ids_by_ngram[ngram]
        clean_words = [
            word for pos, word in enumerate(words) if pos not in hit_positions
        ]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), clean_words


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 5), min_size=1, max_size=200), st.integers(1, 9), st.data()
)
def test_fm_index_matches_linear_scan(symbols, sample_step, data):
    text = np.array([*symbols, fm_index.END_SYMBOL], np.int32)
    expected_suffix_array = sorted(
        range(len(text)), key=lambda start: text[start:].tolist()
    )
    assert fm_index.build_suffix_array(text).tolist() == expected_suffix_array
    pattern_strategy = st.lists(st.sampled_from(symbols), min_size=1, max_size=4)
    patterns = data.draw(st.lists(pattern_strategy, min_size=1, max_size=5))
    padded = np.array(
        [[fm_index.BLANK_SYMBOL] * (4 - len(pattern)) + pattern for pattern in patterns]
    )
    actual = fm_index.FMIndex(text, sample_step).occurrences(padded)
    assert sorted(zip(*actual)) == [
        (pattern_index, start)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]


def test_sample_matches_reference(spark):
    rows = corpus.read_sample_rows("documents", "doc_id", "text")
    items = corpus.read_sample_rows("benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids, _ in reference_matches(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert collect_rows(
        queries.benchmark_hits(spark, get_sample_dir("odd"))
    ) == corpus.sort_rows(expected)


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(shard_bytes=300, block_bytes=250)]
)
def test_edge_case_documents_and_benchmark_items(spark, search):
    # The benchmark items are synthetic.
    question = "Which of the twelve rivers runs north, and why does it do so?"
    items = [
        *[
            (2, question),
            (10, question.upper()),
            (10, question),
            (None, "çödé\u00a0joined"),
        ],
        *[
            (3, "Again, again!"),
            (4, None),
            (5, " ?! "),
            (6, corpus.prose(1, 60)),
            (7, "ONE"),
        ],
    ]
    rows = [
        (1, f"Quiz:\n{question}\nNext."),
        (2, "which of the twelve rivers"),
        (3, "runs north and why does it do so"),
        *corpus.make_edge_case_documents(),
    ]
    docs = corpus.documents(spark, rows, 1)
    benchmark = make_df(spark, ITEMS_SCHEMA, items)
    result = find_contamination(
        docs, corpus.with_conflicting_columns(benchmark), search
    )
    actual = collect_rows(
        result, "doc_id", "n_words", "n_hit", "item_ids", "clean_text"
    )
    expected = list(reference_matches(rows, items))
    assert corpus.sort_rows(
        (*r[:4], reference_words(r[4])) for r in actual
    ) == corpus.sort_rows(expected)
    assert (1, 15, 13, ["10", "2"], "Quiz:\nNext.") in actual
    clean_docs = filter_uncontaminated(docs, benchmark, search)
    expected_clean = [row for row, hits in zip(rows, expected) if not hits[2]]
    assert clean_docs.columns == docs.columns
    assert collect_rows(clean_docs, "doc_id", "text") == corpus.sort_rows(
        expected_clean
    )


def test_empty_inputs(spark):
    docs = corpus.documents(spark, [(1, "some words"), (2, None)])
    assert filter_uncontaminated(docs, make_df(spark, ITEMS_SCHEMA, [])).count() == 2
    benchmark = make_df(spark, ITEMS_SCHEMA, [(1, "some words")])
    assert find_contamination(corpus.documents(spark, []), benchmark).collect() == []
