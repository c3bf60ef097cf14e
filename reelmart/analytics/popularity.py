"""Movie popularity: monthly rankings, rolling metrics, spike detection and rating concentration.

Per-movie window partitions hold one row per month, so the date range bounds their size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import month_index, month_key_from_index, utc_year
from reelmart.functions.measures import (
    weighted_rating_term,
    rating_weight,
    weighted_mean_rating,
)
from reelmart.scaling.joins import join_sized_lookup
from reelmart.scaling.ranking import top_per_group
from reelmart.sources.scratch import ScratchTable, materialize


def rank_movies_by_month(
    fact: DataFrame, dim_movie: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's most rated movies with their prior-month rank, even if outside the top N.

    To avoid ranking a whole month, the prior rank is the count of rows with an equal or higher
    sort key.
    """
    # Rank by rating count, then tag count, breaking ties by the lowest movie key.
    movie_months = materialize(
        fact.filter("rating_count > 0").withColumn("month", month_index("month_key"))
    ).withColumn(
        "standing", F.expr("struct(rating_count, tag_count, ~movie_key AS key)")
    )
    order_cols = [F.desc("rating_count"), F.desc("tag_count"), "movie_key"]
    top_movies = ScratchTable(
        top_per_group(movie_months.drop("standing"), ["month"], order_cols, top_n)
    )

    join_keys = ["movie_key", "month"]
    previous_month_keys = top_movies.rows.selectExpr("movie_key", "month - 1 AS month")
    thresholds = join_sized_lookup(
        movie_months, previous_month_keys, top_movies.size, join_keys
    ).selectExpr(*join_keys, "standing AS mark")
    previous_ranks = (
        join_sized_lookup(
            movie_months.select("month", "standing"),
            thresholds,
            top_movies.size,
            "month",
        )
        .filter("standing >= mark")
        .groupBy("movie_key", F.expr("month + 1 AS month"))
        .agg(F.expr("count(*) AS previous_place"))
    )
    return (
        top_movies.rows.join(previous_ranks, join_keys, "left")
        .join(dim_movie.select("movie_key", "title"), "movie_key")
        .selectExpr(
            "month_key",
            "place",
            "movie_key",
            "title",
            "rating_count",
            "avg_rating",
            "tag_count",
            "previous_place",
            "count(*) OVER (PARTITION BY movie_key ORDER BY month) AS months_in_chart",
        )
    )


def compute_rolling_metrics(fact: DataFrame) -> DataFrame:
    """Gap-fill each movie's months and add month-over-month, 12-month and cumulative metrics."""
    movie_window = Window.partitionBy("movie_key").orderBy("month")
    # A freshly pruned fact table already has this ordering, so only the gap-filled rows are sorted.
    fact_window = Window.partitionBy("movie_key").orderBy("month_key")
    active_months = fact.withColumn("month", month_index("month_key")).withColumn(
        "next_month", F.lead("month").over(fact_window)
    )
    gap_filled = active_months.selectExpr(
        "*", "explode(sequence(0L, coalesce(next_month - month - 1, 0))) AS idle"
    ).selectExpr(
        "movie_key",
        "month + idle AS month",
        "if(idle = 0, rating_count, 0) AS rating_count",
        "avg_rating",
    )
    rolling_12m_window = movie_window.rowsBetween(-11, Window.currentRow)
    cumulative_window = movie_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return gap_filled.withColumns(
        {
            "month_before": F.lag("rating_count").over(movie_window),
            "ratings_12m": F.sum("rating_count").over(rolling_12m_window),
            "rating_points": F.sum(weighted_rating_term()).over(rolling_12m_window),
            "rating_weight": F.sum(rating_weight()).over(rolling_12m_window),
            "ratings_to_date": F.sum("rating_count").over(cumulative_window),
        }
    ).select(
        "movie_key",
        month_key_from_index("month").alias("month_key"),
        "rating_count",
        F.expr("rating_count - month_before AS rating_change"),
        "ratings_12m",
        weighted_mean_rating().alias("mean_rating_12m"),
        "ratings_to_date",
    )


def detect_rating_spikes(
    fact: DataFrame, min_ratings: int = 5, min_lift: int = 5
) -> DataFrame:
    """Find months where a movie's rating count reaches ``min_lift`` times its prior 12-month mean.

    The movie must have at least 12 months of history and ``min_ratings`` ratings in that month.
    """
    movie_window = Window.partitionBy("movie_key").orderBy("month")
    with_history = fact.withColumn("month", month_index("month_key")).withColumns(
        {
            "first_month": F.first("month").over(movie_window),
            "year_before": F.zeroifnull(
                F.sum("rating_count").over(movie_window.rangeBetween(-12, -1))
            ),
        }
    )
    return (
        with_history.filter(
            f"month - first_month >= 12 AND rating_count >= {min_ratings:d}"
        )
        .filter(f"12 * rating_count >= {min_lift:d} * year_before")
        .selectExpr(
            "movie_key",
            "month_key",
            "rating_count",
            "avg_rating",
            "year_before / 12 AS baseline",
            "try_divide(12 * rating_count, year_before) AS lift",
        )
    )


def compute_rating_concentration(ratings: DataFrame) -> DataFrame:
    """Compute the yearly concentration of ratings across movies, including the Gini coefficient.

    Movies are grouped into a histogram by rating count. A year with n ratings has fewer than
    sqrt(2n) distinct counts, so the histogram is sorted instead of the individual movies.
    """
    histogram = (
        ratings.groupBy(utc_year("event_sec").alias("year"), "movie_id")
        .agg(F.expr("count(*) AS level"))
        .groupBy("year", "level")
        .agg(F.expr("count(*) AS tied"), F.expr("level * count(*) AS tied_ratings"))
    )
    year_window = Window.partitionBy("year")
    higher_counts_window = year_window.orderBy(F.desc("level")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_totals = histogram.withColumns(
        {
            "movies": F.sum("tied").over(year_window),
            "ratings": F.sum("tied_ratings").over(year_window),
            "movies_above": F.zeroifnull(F.sum("tied").over(higher_counts_window)),
            "ratings_above": F.zeroifnull(
                F.sum("tied_ratings").over(higher_counts_window)
            ),
        }
    )
    top_percent_movies_sql = (
        "least(tied, greatest((movies + 99) div 100 - movies_above, 0))"
    )
    movies_for_half_sql = (
        "least(tied, greatest(ceil((ratings / 2 - ratings_above) / level), 0))"
    )
    pairwise_diff_sql = "double(tied) * (ratings_above - movies_above * level)"
    return with_totals.groupBy("year", "movies", "ratings").agg(
        F.expr("max(level) / ratings AS top_movie_share"),
        F.expr(f"sum(level * {top_percent_movies_sql}) / ratings AS top_percent_share"),
        F.expr(f"sum({movies_for_half_sql}) AS movies_for_half"),
        F.expr(f"sum({pairwise_diff_sql}) / movies / ratings AS gini"),
    )
