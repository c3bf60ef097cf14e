"""Approximate aggregations that use fixed-size sketches to avoid shuffling every event."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions import dates
from reelmart.scaling.joins import join_lookup

# Each HyperLogLog (HLL) sketch has 2 ** 14 registers: at most 16 KiB, with a typical error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
PERCENTILES = (10, 25, 50, 75, 90, 99)
# This many counters keep the error in each tag's count below 0.03% of all tag rows.
MAX_TRACKED_TAGS = 10_000


def build_audience_sketches(events: DataFrame, genres: DataFrame) -> DataFrame:
    """Build an event count and HLL sketch of users per genre and month, for catalog movies only."""
    return (
        join_lookup(events, genres, "movie_id")
        .groupBy(dates.month_key("event_sec").alias("month_key"), "primary_genre")
        .agg(
            F.expr("count(*) AS events"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_audience_by_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate each genre's distinct users per month, per year and overall."""
    return (
        sketches.select(
            "*", dates.explode_periods("month_key", ("month", "year", "all"))
        )
        .withColumn("period", dates.period_label("grain", "first_month"))
        .groupBy("primary_genre", "grain", "period")
        .agg(
            F.expr("sum(events) AS events"),
            F.expr("greatest(hll_sketch_estimate(hll_union_agg(sketch)), 1) AS users"),
        )
    )


def estimate_activity_quantiles(ratings: DataFrame) -> DataFrame:
    """Estimate yearly quantiles of ratings per movie and per user, and ingestion delay (seconds)."""
    with_year = ratings.withColumn("year", dates.utc_year("event_sec"))
    measure_dfs = {
        "movie_ratings": with_year.groupBy("year", "movie_id").agg(
            F.expr("count(*) AS value")
        ),
        "user_ratings": with_year.groupBy("year", "user_id").agg(
            F.expr("count(*) AS value")
        ),
        "landing_delay": with_year.selectExpr(
            "year", "landed_sec - event_sec AS value"
        ),
    }
    values = reduce(
        DataFrame.union,
        [
            df.selectExpr("year", f"'{name}' AS measure", "value")
            for name, df in measure_dfs.items()
        ],
    )
    fractions = [percentile / 100 for percentile in PERCENTILES]
    estimates = values.groupBy("year", "measure").agg(
        F.expr("count(*) AS population"),
        F.percentile_approx("value", fractions, QUANTILE_ACCURACY).alias("estimates"),
    )
    exploded_percentiles = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    )
    return estimates.select("*", exploded_percentiles.alias("pct", "estimate")).select(
        "year", "measure", "pct", "population", "estimate"
    )


def estimate_frequent_tags(tags: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return tags estimated to account for at least ``min_share`` of a year's rows.

    Each task keeps a fixed number of counters, so the full set of distinct tags is never shuffled.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = max(MAX_TRACKED_TAGS, 20 * top_k)
    return (
        tags.groupBy(dates.utc_year("event_sec").alias("year"))
        .agg(
            F.expr("count(*) AS year_rows"),
            F.expr(f"approx_top_k(tag, {top_k}, {max_items_tracked}) AS leaders"),
        )
        .selectExpr("year", "year_rows", "inline(leaders) AS (tag, uses)")
        .filter(f"uses >= {min_share} * year_rows")
        .select("year", "tag", "year_rows", "uses")
    )
