"""An interpretable quality classifier built from a few weighted rules over text statistics."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.core.documents import unwrap_rows, wrap_rows
from reelmart.llm.quality.rule_fit import (
    Rule,
    holds,
    fit_lasso_logistic,
    generate_tree_rules,
)
from reelmart.llm.quality.statistics import text_counts
from reelmart.sources.scratch import ScratchTable

# Maps each feature to its (numerator, denominator) text counts. None means use the raw count.
FEATURES = {
    "words": ("n_words", None),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as the intercept plus the weights of matching rules.

    Each rule is a SQL predicate over :data:`FEATURES`.
    """

    intercept: float
    weights: dict[str, float]

    def compiled(self) -> Column:
        """Return the probability of good quality as an expression over the feature columns."""
        terms = [
            F.when(F.expr(rule), w).otherwise(0.0) for rule, w in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def scored(self, docs: DataFrame) -> DataFrame:
        """Return the documents with a ``score`` column computed from the text alone."""
        return unwrap_rows(_with_features(docs), score=self.compiled())


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    trees: int = 60,
    depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit a model of ``labels.quality`` on up to ``max_training_rows`` documents sampled by id hash.

    A larger ``penalty`` selects fewer rules. Labels other than 0 and 1 and labels with no matching
    document are ignored, and multiple labels for a document are averaged. Unless both classes are
    present, the model has no rules and predicts the smoothed label mean (0.5 with no labels).
    """
    sample = _sample_training_data(docs, labels, max_training_rows)
    targets = sample[:, 0]
    features = np.asfortranarray(sample[:, 1:])
    rules = generate_tree_rules(features, targets, trees, depth)
    rule_matrix = (
        np.array([holds(rule, features) for rule in rules])
        .reshape(len(rules), len(targets))
        .T
    )
    intercept, weights = fit_lasso_logistic(rule_matrix, targets, penalty)
    return RuleEnsemble(
        intercept, {_rule_to_sql(r): float(w) for r, w in zip(rules, weights) if w}
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> np.ndarray:
    """Collect a sample of ``[label, *features]`` rows in an order independent of partitioning."""
    valid_labels = ScratchTable(
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    # Downsample first to keep the sort small regardless of the number of partitions.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    downsampled = valid_labels.rows.filter(
        sample_key <= 2 * max_rows / max(valid_labels.size, 1)
    )
    sampled_labels = F.broadcast(
        downsampled.orderBy(sample_key, "doc_id").limit(max_rows)
    )
    examples = _with_features(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    )
    examples = examples.select("row.doc_id", "row.label", *FEATURES).distinct()
    rows = examples.orderBy(examples.columns).limit(max_rows).drop("doc_id").collect()
    valid_labels.discard()
    return np.array(rows, float).reshape(len(rows), 1 + len(FEATURES))


def _with_features(docs: DataFrame) -> DataFrame:
    counts = F.col("counts")
    return wrap_rows(docs, text_counts(docs.sparkSession).alias("counts")).withColumns(
        {
            name: counts[numerator]
            / (F.greatest(counts[denominator], F.lit(1)) if denominator else 1)
            for name, (numerator, denominator) in FEATURES.items()
        }
    )


def _rule_to_sql(rule: Rule) -> str:
    feature_names = list(FEATURES)
    return " AND ".join(
        f"{feature_names[feature]} {'>' if above else '<='} {threshold!r}D"
        for feature, above, threshold in rule
    )


def _balanced_sum(terms: list[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
