"""Prune movies with too little activity to analyse from all three star tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import month_key
from reelmart.operators.titles import FILM_TYPE
from reelmart.scaling.joins import join_lookup
from reelmart.scaling.spreading import join_copartitioned, repartition_by_key
from reelmart.schemas import Star
from reelmart.settings import PruneRules

ACTIVITY_COUNTS = ["total_ratings", "total_tags", "active_months"]
ACTIVITY_COLUMNS = [*ACTIVITY_COUNTS, "avg_monthly_rating"]


def activity_stats(fact: DataFrame, unique_months: bool = False) -> DataFrame:
    """Compute lifetime activity statistics per movie. Months with only tags count as active.

    ``unique_months`` assumes one row per movie and month, as in a freshly built fact table. This
    avoids two hash tables per task, each with as many entries as the task has input rows.
    """
    count_months = F.count if unique_months else F.count_distinct
    return fact.groupBy("movie_key").agg(
        F.expr("sum(rating_count) AS total_ratings"),
        F.expr("sum(tag_count) AS total_tags"),
        count_months("month_key").alias("active_months"),
        F.expr("avg(avg_rating) AS avg_monthly_rating"),
    )


def compute_threshold_stats(events: DataFrame, rules: PruneRules) -> DataFrame:
    """Compute the subset of :func:`activity_stats` needed by ``rules`` directly from unioned events.

    A movie's first and last events show whether it has at least two active months. Unless the rules
    require more, the month count is capped at two, which reduces the shuffle to one row per movie.
    """
    if rules.min_active_months <= 2:
        active_months = F.when(
            month_key("min(event_sec)") == month_key("max(event_sec)"), 1
        ).otherwise(2)
    else:
        active_months = F.count_distinct(month_key("event_sec"))
    return events.groupBy(F.expr("movie_id AS movie_key")).agg(
        F.expr("count_if(is_rating) AS total_ratings"),
        F.expr("count_if(NOT is_rating) AS total_tags"),
        active_months.alias("active_months"),
    )


def with_activity(
    dim_movie: DataFrame, stats: DataFrame, both_spread: bool = False
) -> DataFrame:
    """Add lifetime activity statistics, with zero counts for movies without events.

    ``both_spread`` assumes the inputs are co-partitioned by movie and joins them without a shuffle.
    """
    join = join_copartitioned if both_spread else join_lookup
    return join(dim_movie, stats, "movie_key", "left").fillna(0, ACTIVITY_COUNTS)


def active_movie_condition(rules: PruneRules = PruneRules()) -> str:
    """Return the SQL predicate on ``total_ratings`` and ``active_months`` for retaining a movie."""
    return (
        f"total_ratings >= {rules.min_total_ratings:d}"
        f" AND active_months >= {rules.min_active_months:d}"
    )


def drop_non_films(dim_movie: DataFrame) -> DataFrame:
    """Drop rows with a non-film title type. Rows with an unknown type are kept."""
    if "title_type" not in dim_movie.columns:
        return dim_movie
    return dim_movie.filter(f"title_type IS NULL OR title_type = '{FILM_TYPE}'")


def prune_movies(
    dim_movie: DataFrame, stats: DataFrame, rules: PruneRules
) -> DataFrame:
    """Return the dimension rows that pass all rules, unchanged."""
    active_movies = with_activity(drop_non_films(dim_movie), stats).filter(
        active_movie_condition(rules)
    )
    return active_movies.filter(_release_year_condition(dim_movie, rules)).drop(
        *ACTIVITY_COLUMNS
    )


def filter_fact_by_movies(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Keep the fact rows whose movie is in the dimension."""
    return fact.join(dim_movie.select("movie_key").distinct(), "movie_key", "semi")


def drop_unused_months(dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Drop months that no fact row references."""
    return dim_date.join(fact.select("month_key").distinct(), "month_key", "semi")


def prune_star(star: Star, rules: PruneRules = PruneRules()) -> Star:
    """Remove movies that fail the rules, then their fact rows, then any unreferenced months."""
    dim_movie = prune_movies(
        star.dim_movie, activity_stats(star.fact_movie_month), rules
    )
    fact = filter_fact_by_movies(star.fact_movie_month, dim_movie)
    return Star(dim_movie, drop_unused_months(star.dim_date, fact), fact)


def with_pruning_flags(
    fact: DataFrame, dim_movie: DataFrame, rules: PruneRules
) -> DataFrame:
    """Add ``in_catalog`` and ``kept`` (passes the rules) flags to a freshly built fact table.

    The fact table is scanned once. The window is safe at any scale because a movie has one row per
    month. It leaves each movie's rows sorted by month, so later windows need no extra sort.
    The catalog is also repartitioned by key. With the session's partition count it could have more
    partitions than the repartitioned fact table, which Spark would then reshuffle and coalesce into
    a few large tasks.
    """
    movie_window = Window.partitionBy("movie_key").orderBy("month_key")
    lifetime_window = movie_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_recent = F.expr(f"any({_release_year_condition(dim_movie, rules)}) AS is_recent")
    catalog = (
        repartition_by_key(dim_movie, "movie_key").groupBy("movie_key").agg(is_recent)
    )
    fact_with_stats = fact.withColumns(
        {
            "total_ratings": F.sum("rating_count").over(lifetime_window),
            "active_months": F.count("*").over(lifetime_window),
        }
    )
    return join_copartitioned(fact_with_stats, catalog, "movie_key", "left").selectExpr(
        *fact.columns,
        "is_recent IS NOT NULL AS in_catalog",
        f"is_recent IS TRUE AND {active_movie_condition(rules)} AS kept",
    )


def _release_year_condition(dim_movie: DataFrame, rules: PruneRules) -> str:
    if rules.min_release_year is None or "release_year" not in dim_movie.columns:
        return "true"
    return f"coalesce(release_year, 0) >= {rules.min_release_year:d}"
