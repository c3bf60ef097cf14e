"""Test host rules against reference metrics, and the rule ensemble against held-out labels."""

import zlib
from collections import Counter

import numpy as np
import pytest

from reelmart.llm import queries
from reelmart.llm.quality import host_rules, rule_fit
from reelmart.llm.quality.rule_ensemble import fit_rule_ensemble
from tests.llm import corpus
from tests.support import make_df, collect_rows, get_sample_dir

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
DOCS_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_metrics(text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    ngrams = corpus.word_ngrams(words, 8)
    counts = Counter(ngrams)
    repeated = {
        pos + k
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def make_host_documents(**counts_by_host):
    rows = [
        (
            corpus.prose(index, 40) if index < num_passing else "too short",
            f"https://WWW.{host}.test/a",
        )
        for host, (num_passing, num_failing) in counts_by_host.items()
        for index in range(num_passing + num_failing)
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def test_sample_metrics_match_reference(spark):
    expected = [
        (i, *reference_metrics(t))
        for i, t in corpus.read_sample_rows("documents", "doc_id", "text")
    ]
    result = queries.host_quality(spark, get_sample_dir("odd")).toArrow()
    assert collect_rows(result, "doc_id", *METRIC_COLUMNS) == corpus.sort_rows(expected)
    assert all(
        failed != accepted
        for failed, accepted in collect_rows(result, "base_failed", "kept")
    )


def test_edge_case_metrics_with_null_host(spark):
    rows = corpus.make_edge_case_documents()
    docs = corpus.with_conflicting_columns(
        make_df(spark, DOCS_WITH_SOURCE_SCHEMA, [(*row, None) for row in rows])
    )
    expected = [
        (i, *reference_metrics(text), not reference_metrics(text)[-1])
        for i, text in rows
    ]
    result = host_rules.evaluate_documents(docs)
    assert collect_rows(result, "doc_id", *METRIC_COLUMNS, "kept") == corpus.sort_rows(
        expected
    )
    accepted = host_rules.filter_accepted(docs)
    assert accepted.columns == docs.columns
    passing_rows = [row for row in rows if not reference_metrics(row[1])[-1]]
    assert collect_rows(accepted, "doc_id", "text") == corpus.sort_rows(passing_rows)


def test_rejects_low_quality_host_but_keeps_small_sample_host(spark):
    typical_hosts = {f"site{index}": (45 + index % 4, 5) for index in range(30)}
    docs = make_df(
        spark,
        DOCS_WITH_SOURCE_SCHEMA,
        make_host_documents(junk=(20, 40), unlucky=(1, 2), **typical_hosts),
    )
    accepted_counts = Counter(
        host for host, in collect_rows(host_rules.filter_accepted(docs), "source")
    )
    assert accepted_counts["https://WWW.junk.test/a"] == 0
    assert accepted_counts["https://WWW.unlucky.test/a"] == 1
    assert accepted_counts["https://WWW.site0.test/a"] == 45
    failure_rates = dict(
        collect_rows(host_rules.evaluate_documents(docs), "host", "host_failure_rate")
    )
    assert (
        0.1 < failure_rates["unlucky.test"] < 0.5 < failure_rates["junk.test"] < 2 / 3
    )


def test_keeps_passing_documents_when_hosts_have_similar_failure_rates(spark):
    docs = make_df(
        spark,
        DOCS_WITH_SOURCE_SCHEMA,
        make_host_documents(first=(10, 40), second=(11, 40)),
    )
    assert host_rules.filter_accepted(docs).count() == 21


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 60, 20_000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts = make_df(
        spark,
        "n_docs bigint, n_failed bigint",
        zip(doc_counts.tolist(), failure_counts.tolist()),
    )
    prior = host_rules.BetaPrior.fitted(hosts)
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_scores_predict_held_out_labels(spark):
    labels = dict(
        corpus.read_sample_rows("labels", "doc_id", "quality", scale="sf0.01")
    )
    rows = collect_rows(queries.quality_scores(spark, get_sample_dir("sf0.01")))
    assert len(rows) == 1000
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    is_correct = [
        labels[i] == predicted
        for i, held_out, _, predicted in rows
        if held_out and i in labels
    ]
    assert np.mean(is_correct) >= 0.95


def test_ensemble_is_sparse_deterministic_and_scores_edge_cases(spark):
    texts = [
        corpus.prose(n, 30 + n).replace(" ", " " if n % 4 else "### ")
        for n in range(200)
    ]
    rows = [*enumerate(texts), *corpus.make_edge_case_documents()]
    label_rows = [(n, int(n % 4 > 0)) for n in range(150)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (777, 0),
    ]
    labels = corpus.with_conflicting_columns(make_df(spark, LABELS_SCHEMA, label_rows))
    docs = corpus.documents(spark, rows)
    model = fit_rule_ensemble(docs, labels, max_training_rows=100)
    assert 1 <= len(model.weights) <= 5
    assert model == fit_rule_ensemble(
        docs.repartition(5), labels, max_training_rows=100
    )
    scores = collect_rows(model.scored(docs), "doc_id", "score")
    assert len(scores) == len(rows) and all(0 < score < 1 for _, score in scores)
    assert all((dict(scores)[n] > 0.5) == (n % 4 > 0) for n in range(150, 200))


def test_learns_conjunction_and_lasso_converges_to_optimum():
    rng = np.random.default_rng(2)
    features = rng.random((3000, 4))
    true_labels = (features[:, 0] > 0.5) & (features[:, 2] <= 0.4)
    noisy_labels = (true_labels ^ (rng.random(3000) < 0.05)).astype(float)
    rules = rule_fit.generate_tree_rules(features, noisy_labels, trees=30, depth=3)
    rule_matrix = np.column_stack([rule_fit.holds(rule, features) for rule in rules])
    intercept, weights = rule_fit.fit_lasso_logistic(
        rule_matrix, noisy_labels, penalty=0.01
    )
    probabilities = 1 / (1 + np.exp(-intercept - rule_matrix @ weights))
    gradient = rule_matrix.T @ (probabilities - noisy_labels) / len(noisy_labels)
    assert np.mean((probabilities > 0.5) == true_labels) > 0.99
    assert np.count_nonzero(weights) < len(rules) / 10
    assert abs(gradient).max() < 0.0101
    assert gradient[weights != 0] == pytest.approx(
        -0.01 * np.sign(weights[weights != 0]), abs=1e-4
    )


def test_empty_inputs(spark):
    empty_df = make_df(spark, DOCS_WITH_SOURCE_SCHEMA, [])
    assert host_rules.evaluate_documents(empty_df).count() == 0
    assert host_rules.filter_accepted(empty_df).count() == 0
    model = fit_rule_ensemble(empty_df, make_df(spark, LABELS_SCHEMA, []))
    assert model.scored(empty_df).count() == 0
    assert collect_rows(
        model.scored(corpus.documents(spark, [(1, None)])), "score"
    ) == [(0.5,)]
