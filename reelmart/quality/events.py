"""Validation of raw events and reconciliation of their counts against the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import month_key
from reelmart.functions.measures import safe_divide, total
from reelmart.functions.text import strip
from reelmart.operators.events import EVENT_KIND_SQL, RATING_IN_RANGE_SQL
from reelmart.scaling.joins import join_lookup
from reelmart.sources.reports import ReportLog
from reelmart.sources.stored import StoredTable

VIOLATION_FLAGS = ("unknown_movie", "missing_value", "off_scale", "future_stamp")

SWEEP_RATING_THRESHOLDS = (1, 5, 10, 20, 50, 100)
SWEEP_MONTH_THRESHOLDS = (1, 2, 3, 6, 12)


def flag_invalid_events(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Deduplicate events, adding a delivery count and the four :data:`VIOLATION_FLAGS`."""
    deduped = events.groupBy(
        "is_rating", "user_id", "movie_id", "event_sec", "rating", "tag"
    ).agg(
        F.expr("count(*) AS deliveries"), F.expr("min(landed_sec) AS first_landed_sec")
    )
    catalog = movies.selectExpr("movie_id", "true AS listed").distinct()
    is_blank_tag = strip("coalesce(tag, '')") == ""
    return join_lookup(deduped, catalog, "movie_id", "left").select(
        F.expr(EVENT_KIND_SQL),
        "user_id",
        "movie_id",
        "event_sec",
        "rating",
        "tag",
        "deliveries",
        F.expr("listed IS NULL AS unknown_movie"),
        (F.isnull("rating") & is_blank_tag).alias("missing_value"),
        F.expr(f"coalesce(NOT {RATING_IN_RANGE_SQL}, false) AS off_scale"),
        F.expr("event_sec > first_landed_sec AS future_stamp"),
    )


def quarantine_invalid_events(
    events: DataFrame, movies: DataFrame, output_dir: str
) -> DataFrame:
    """Write valid and invalid events separately, report violations, and return the invalid events.

    Both are partitions of one table, written in a single pass, so each event is in exactly one.
    """
    spark = events.sparkSession
    flagged = flag_invalid_events(events, movies)
    status = F.expr(f"if({' OR '.join(VIOLATION_FLAGS)}, 'quarantined', 'clean')")
    table = StoredTable(spark, f"{output_dir}/screened_events")
    violation_counts = [
        F.expr(f"count(if({flag}, 1, NULL)) AS {flag}") for flag in VIOLATION_FLAGS
    ]
    classified = flagged.withColumn("status", status)
    metrics = table.replace(
        classified, *violation_counts, partition_by=["status", "kind"]
    )
    ReportLog(spark, output_dir).add("event_faults", metrics)
    return table.read().filter("status = 'quarantined'").select(flagged.columns)


def reconcile_counts(events: DataFrame, flagged_fact: DataFrame) -> DataFrame:
    """Reconcile raw event counts against the fact table, per event kind and month.

    Raw counts come directly from the events, so rows lost from the fact table show as a mismatch.
    """
    raw_counts = events.groupBy(
        "is_rating", month_key("event_sec").alias("month_key")
    ).agg(F.expr("count(*) AS raw_rows"))
    outcomes = {
        "exported_rows": "kept",
        "pruned_rows": "in_catalog AND NOT kept",
        "unknown_rows": "NOT in_catalog",
    }
    fact_counts = (
        flagged_fact.selectExpr(
            "*", "stack(2, true, rating_count, false, tag_count) AS (is_rating, events)"
        )
        .groupBy("is_rating", "month_key")
        .agg(
            *[
                F.expr(f"sum(if({cond}, events, 0)) AS {name}")
                for name, cond in outcomes.items()
            ]
        )
    )
    return (
        raw_counts.join(fact_counts, ["is_rating", "month_key"], "left")
        .fillna(0, list(outcomes))
        .select(F.expr(EVENT_KIND_SQL), "month_key", "raw_rows", *outcomes)
        .withColumn("exported_share", safe_divide("exported_rows", "raw_rows"))
    )


def sweep_thresholds(
    stats: DataFrame,
    movies: DataFrame,
    min_ratings: Sequence[int] = SWEEP_RATING_THRESHOLDS,
    min_months: Sequence[int] = SWEEP_MONTH_THRESHOLDS,
) -> DataFrame:
    """Measure how much data each pair of activity thresholds would retain, for movies with events.

    Movies are pre-aggregated by the highest thresholds they meet, which leaves only a few dozen
    rows to compare with each pair.
    """
    catalog = movies.selectExpr("movie_id AS movie_key", "true AS listed").distinct()
    measures = {
        "movies": "1",
        "fact_rows": "active_months",
        "ratings": "total_ratings",
        "tags": "total_tags",
    }
    tiers = (
        stats.join(catalog, "movie_key", "left")
        .groupBy(
            "listed",
            F.expr(
                f"{_highest_threshold_sql('total_ratings', min_ratings)} AS rating_tier"
            ),
            F.expr(
                f"{_highest_threshold_sql('active_months', min_months)} AS month_tier"
            ),
        )
        .agg(*[F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items()])
    )
    # A placeholder tier keeps every threshold pair in the result even when there are no movies.
    placeholder_tier = stats.sparkSession.sql("SELECT false AS listed")
    padded_tiers = tiers.unionByName(placeholder_tier, allowMissingColumns=True)
    retained = "listed AND rating_tier >= min_ratings AND month_tier >= min_months"
    return (
        padded_tiers.withColumn("min_ratings", F.explode(F.lit(list(min_ratings))))
        .withColumn("min_months", F.explode(F.lit(list(min_months))))
        .groupBy("min_ratings", "min_months")
        .agg(
            *[total(f"if({retained}, {name}, 0)").alias(name) for name in measures],
            safe_divide(f"sum(if({retained}, ratings, 0))", "sum(ratings)").alias(
                "rating_share"
            ),
        )
    )


def _highest_threshold_sql(column: str, thresholds: Sequence[int]) -> str:
    branches = [
        f"WHEN {column} >= {t:d} THEN {t:d}" for t in sorted(thresholds, reverse=True)
    ]
    return f"CASE {' '.join(branches)} END"
