"""Heuristic document quality rules, with failures aggregated by host.

If most of a host's documents fail, the rest are rejected too. Each host's failure rate is shrunk
towards the mean across hosts using an empirical Bayes beta prior, so that a small host is not
rejected because of a few bad pages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.core.documents import (
    IDENTITY_COLUMNS,
    URL_HOST_PATTERN,
    identity,
    exclude_documents,
)
from reelmart.llm.quality.statistics import text_counts
from reelmart.scaling.joins import join_lookup
from reelmart.sources.scratch import materialize

# Minimum and maximum effective sample size of the prior, in documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document rules and for rejecting a host by its smoothed failure rate.

    A rejected host must also exceed the mean failure rate by more than ``min_host_excess``: when
    all hosts fail at similar rates, the host carries no signal about a document's quality.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 20
    max_dup_line_percent: int = 50
    mean_word_chars: tuple[int, int] = (2, 20)
    max_host_failure_rate: float = 0.5
    min_host_excess: float = 0.1

    def failures(self) -> dict[str, Column]:
        """Return each rule's failure predicate. Only the first two reject a document directly."""
        min_chars, max_chars = self.mean_word_chars
        conditions = {
            "too_short": f"n_words < {self.min_words}",
            "repetitive": f"100 * n_repeat_words > {self.max_repeat_percent} * n_words",
            "symbol_heavy": f"100 * n_symbols > {self.max_symbols_per_100_words} * n_words",
            "repeats_lines": f"100 * n_dup_lines > {self.max_dup_line_percent} * n_lines",
            "odd_words": f"word_chars NOT BETWEEN {min_chars} * n_words AND {max_chars} * n_words",
        }
        return {name: F.expr(condition) for name, condition in conditions.items()}


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on true host failure rates, defined by its mean and strength (``alpha + beta``)."""

    mean: float
    strength: float

    @classmethod
    def fitted(cls, host_stats: DataFrame) -> "BetaPrior":
        """Fit to ``n_failed / n_docs`` by the method of moments, subtracting sampling variance.

        Hosts are weighted equally, so a very large host does not dominate the fit. If hosts do not
        differ measurably, the prior gets the maximum strength.
        """
        mean, variance, mean_inverse_count = host_stats.selectExpr(
            "nvl(avg(n_failed / n_docs), 0)",
            "nvl(var_samp(n_failed / n_docs), 0)",
            "nvl(avg(1 / n_docs), 1)",
        ).first()
        min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
        excess_variance = variance - mean * (1 - mean) * mean_inverse_count
        if excess_variance <= 0 or mean_inverse_count == 1:
            return cls(mean, max_strength)
        strength = mean * (1 - mean) * (1 - mean_inverse_count) / excess_variance - 1
        return cls(mean, min(max(strength, min_strength), max_strength))

    def shrunk(self, num_failed: Column, num_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (num_failed + self.mean * self.strength) / (num_docs + self.strength)


def extract_host(source_col: str) -> Column:
    """Extract the lowercase host from a URL or source name, without ``www``; null if absent."""
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(source_col)), URL_HOST_PATTERN, 1), F.lit("")
    )


def evaluate_hosts(
    flagged_docs: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return per-rule failure counts, the smoothed failure rate and ``host_rejected`` by ``host``."""
    rule_names = list(rules.failures())
    host_stats = materialize(
        flagged_docs.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.greatest(*rule_names)).alias("n_failed"),
            *[F.count_if(name).alias(f"n_{name}") for name in rule_names],
        )
    )
    prior = BetaPrior.fitted(host_stats)
    failure_rate = prior.shrunk(F.col("n_failed"), F.col("n_docs"))
    threshold = max(rules.max_host_failure_rate, prior.mean + rules.min_host_excess)
    return host_stats.withColumns(
        {"host_failure_rate": failure_rate, "host_rejected": failure_rate > threshold}
    )


def evaluate_documents(
    docs: DataFrame,
    source_col: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's id, text counts, rule failures, host status, ``base_failed`` and ``kept``.

    ``source_col`` names the URL or source column. A document is kept unless it is too short or
    repetitive, or its host is rejected. Documents without a host skip the host check, null text
    counts as too short, and duplicate rows are counted separately.
    """
    return _with_quality_flags(docs, source_col, rules).drop(*IDENTITY_COLUMNS)


def filter_accepted(
    docs: DataFrame,
    source_col: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the unmodified input rows that :func:`evaluate_documents` marks as ``kept``."""
    return exclude_documents(
        docs,
        _with_quality_flags(docs, source_col, rules).filter("NOT kept"),
        F.col(source_col),
    )


def _with_quality_flags(
    docs: DataFrame, source_col: str, rules: QualityThresholds
) -> DataFrame:
    doc_stats = docs.select(
        "doc_id",
        *identity(F.col(source_col)),
        extract_host(source_col).alias("host"),
        text_counts(docs.sparkSession).alias("counts"),
    )
    flagged_docs = materialize(doc_stats.select("*", "counts.*").drop("counts"))
    flagged_docs = flagged_docs.withColumns(rules.failures())
    host_results = evaluate_hosts(flagged_docs, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    return (
        join_lookup(flagged_docs, host_results, "host", "left")
        .fillna({"host_rejected": False})
        .withColumn("base_failed", F.expr("too_short OR repetitive"))
        .withColumn("kept", F.expr("NOT (base_failed OR host_rejected)"))
    )
