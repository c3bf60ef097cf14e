"""Build the monthly fact table and the month dimension from events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions import dates
from reelmart.functions.measures import to_micros, rounded_mean
from reelmart.scaling.joins import join_lookup
from reelmart.scaling.spreading import split_hot_keys, repartition_by_key
from reelmart.schemas import FACT_KEY

ADDITIVE_MEASURES = ("rating_count", "scored_count", "rating_micros", "tag_count")
STAGED_ATTRIBUTES = (
    "title",
    "genres",
    "primary_genre",
    "release_year",
    "imdbId",
    "tmdbId",
)


def aggregate_monthly_totals(events: DataFrame) -> DataFrame:
    """Aggregate unioned events into exact, additive totals per movie and UTC month.

    Ratings and tags share one aggregation, so there is one shuffle and no join. Map-side
    aggregation reduces even the most popular movie to one row per month in each task.
    """
    return events.groupBy(
        F.expr("movie_id AS movie_key"), dates.month_key("event_sec").alias("month_key")
    ).agg(
        F.expr("count_if(is_rating) AS rating_count"),
        F.expr("count(rating) AS scored_count"),
        F.sum(to_micros("rating")).alias("rating_micros"),
        F.expr("count_if(NOT is_rating) AS tag_count"),
    )


def aggregate_monthly_totals_by_movie(events: DataFrame) -> DataFrame:
    """Return the rows of :func:`aggregate_monthly_totals` in small partitions keyed by movie.

    Most movie-months have only one or two events, so map-side aggregation needs a hash table
    nearly as large as the task's input. Only hot keys are aggregated before the shuffle.

    Scan tasks buffer their shuffle output, so rows are kept narrow. A single ``weight`` encodes
    all three counts: it is negative for tags, and paired with ``micros`` for scored ratings.
    """
    regular_events, hot_events = split_hot_keys(events, "movie_id")
    partials = regular_events.select(
        F.expr("movie_id AS movie_key"),
        dates.month_key("event_sec").alias("month_key"),
        F.expr("if(is_rating, 1L, -1L) AS weight"),
        to_micros("rating").alias("micros"),
    )
    if hot_events is not None:
        stack_args = "scored_count, rating_micros, rating_count - scored_count, NULL, -tag_count, NULL"
        hot_totals = aggregate_monthly_totals(hot_events)
        partials = partials.union(
            hot_totals.selectExpr(
                *FACT_KEY, f"stack(3, {stack_args}) AS (weight, micros)"
            )
        )
    return (
        repartition_by_key(partials, "movie_key", sized_by=events)
        .groupBy(*FACT_KEY)
        .agg(
            F.expr("sum(greatest(weight, 0)) AS rating_count"),
            F.expr("sum(nvl2(micros, weight, 0)) AS scored_count"),
            F.expr("sum(micros) AS rating_micros"),
            F.expr("sum(greatest(-weight, 0)) AS tag_count"),
        )
    )


def build_fact_from_totals(
    totals: DataFrame, *extra_columns: str | Column
) -> DataFrame:
    """Select the five fact columns plus ``extra_columns``. Means are rounded only here."""
    mean = rounded_mean("rating_micros", "scored_count").alias("avg_rating")
    return totals.select(*FACT_KEY, "rating_count", mean, "tag_count", *extra_columns)


def build_monthly_fact(events: DataFrame) -> DataFrame:
    """Build one row per movie and month with events. Counts include duplicates and null values."""
    return build_fact_from_totals(aggregate_monthly_totals(events))


def build_month_dimension(df: DataFrame) -> DataFrame:
    """Build one row of calendar attributes per ``month_key`` in ``df``, without filling gaps."""
    months = df.select("month_key").distinct()
    month_dates = months.select(
        "month_key",
        dates.month_start("month_key").alias("month_start"),
        dates.year_of("month_key").alias("year"),
    )
    return month_dates.select(
        "*",
        F.expr("month_key % 100 AS month_number"),
        # Cast to timestamp_ntz so formatting does not depend on the session time zone.
        F.expr("date_format(cast(month_start AS timestamp_ntz), 'MMMM') AS month_name"),
        F.expr("concat('Q', quarter(month_start)) AS quarter"),
        dates.period_label("'month'", "month_key").alias("year_month"),
        dates.decade_of("year").alias("decade"),
    )


def build_wide_monthly_table(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Join catalog attributes to the fact table. They are null for movies not in the catalog."""
    monthly = fact.select(
        "movie_key",
        dates.month_start("month_key").alias("month_start"),
        "rating_count",
        "avg_rating",
        "tag_count",
    )
    attributes = dim_movie.select("movie_key", *STAGED_ATTRIBUTES)
    return join_lookup(monthly, attributes, "movie_key", "left")
