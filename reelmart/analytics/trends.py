"""Fact table metrics over time, overall and by movie attribute.

Distinct movies are counted by first aggregating the fact table to one row per movie and period.
The second step is then a plain count, which supports partial aggregation for any group size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions import dates
from reelmart.functions.measures import (
    fact_sum_exprs,
    merge_fact_sum_exprs,
    safe_divide,
    weighted_mean_rating,
)
from reelmart.functions.text import NO_GENRES, UNKNOWN_GENRE, distinct_entries

GRAINS = ("month", "quarter", "year", "decade", "all")


def aggregate_by_movie_and_year(fact: DataFrame) -> DataFrame:
    """Aggregate the fact table to one row per movie and year."""
    return fact.groupBy("movie_key", dates.year_of("month_key").alias("year")).agg(
        *fact_sum_exprs()
    )


def group_sum_exprs() -> list[Column]:
    """Return count and sum expressions for input pre-aggregated to one row per movie and group."""
    return [F.expr("count(*) AS movies"), *merge_fact_sum_exprs()]


def summary_metric_columns() -> list[Column | str]:
    """Return movie, rating and tag counts and mean rating from :func:`group_sum_exprs` output."""
    return ["movies", "ratings", "tags", weighted_mean_rating().alias("mean_rating")]


def aggregate_by_period(fact: DataFrame) -> DataFrame:
    """Aggregate summary metrics by month, quarter, year, decade and all time.

    A movie is counted only in its first active month of each period. This makes the distinct movie
    count additive like the other measures, so all grains roll up from one small monthly aggregate.
    """
    previous_active_month = F.lag("month_key").over(
        Window.partitionBy("movie_key").orderBy("month_key")
    )
    first_seen_counts = [
        F.count_if(~dates.is_same_period(grain, "month_key", "previous")).alias(
            f"opens_{grain}"
        )
        for grain in GRAINS
    ]
    grain_cases_sql = " ".join(f"WHEN '{grain}' THEN opens_{grain}" for grain in GRAINS)
    return (
        fact.withColumn("previous", previous_active_month)
        .groupBy("month_key")
        .agg(*first_seen_counts, *fact_sum_exprs())
        .select("*", dates.explode_periods("month_key", GRAINS))
        .groupBy("grain", dates.period_label("grain", "first_month").alias("period"))
        .agg(
            F.expr(f"sum(CASE grain {grain_cases_sql} END) AS movies"),
            *merge_fact_sum_exprs(),
        )
        .withColumn("tags_per_rating", safe_divide("tags", "ratings"))
        .select("grain", "period", *summary_metric_columns(), "tags_per_rating")
    )


def aggregate_by_genre_and_month(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Return monthly metrics per primary genre, with rating share and prior-year rating count."""
    # Month keys are YYYYMM, so an offset of -100 is the same month in the prior year.
    prior_year_window = (
        Window.partitionBy("primary_genre")
        .orderBy("month_key")
        .rangeBetween(-100, -100)
    )
    return (
        fact.join(dim_movie.select("movie_key", "primary_genre"), "movie_key")
        .groupBy("primary_genre", "month_key")
        .agg(F.expr("count(*) AS movies"), *fact_sum_exprs())
        .select(
            "primary_genre",
            "month_key",
            *summary_metric_columns(),
            _rating_share("month_key"),
            F.zeroifnull(F.sum("ratings").over(prior_year_window)).alias(
                "ratings_year_ago"
            ),
        )
    )


def aggregate_by_language_and_year(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Return yearly metrics per original language, with rating share, rank and prior-year share."""
    languages = dim_movie.selectExpr(
        "movie_key", "tmdb_original_language AS original_language"
    )
    shares = (
        aggregate_by_movie_and_year(fact)
        .join(languages, "movie_key")
        .groupBy("original_language", "year")
        .agg(*group_sum_exprs())
        .select(
            "original_language",
            "year",
            *summary_metric_columns(),
            _rating_share("year"),
        )
    )
    prior_year_window = (
        Window.partitionBy("original_language").orderBy("year").rangeBetween(-1, -1)
    )
    return shares.select(
        "*",
        F.expr(
            "bigint(rank() OVER (PARTITION BY year ORDER BY ratings DESC)) AS place"
        ),
        F.max("rating_share").over(prior_year_window).alias("previous_share"),
    )


def aggregate_by_movie_age(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Aggregate by release decade and years since release, excluding null release years."""
    release_years = dim_movie.select("movie_key", "release_year").dropna()
    return (
        aggregate_by_movie_and_year(fact)
        .join(release_years, "movie_key")
        .groupBy(
            dates.decade_of("release_year").alias("release_decade"),
            F.expr("try_subtract(year, release_year) AS age_years"),
        )
        .agg(*group_sum_exprs())
        .select(
            "release_decade",
            "age_years",
            *summary_metric_columns(),
            _rating_share("release_decade"),
        )
    )


def aggregate_by_exploded_genre(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Aggregate yearly metrics by genre, counting each movie under all of its genres.

    ``allocated_ratings`` splits a movie's rating count evenly across its genres, so it sums to the
    overall total.
    """
    genre_lists = dim_movie.select(
        "movie_key", distinct_entries("effective_genres", NO_GENRES).alias("listed")
    )
    genres = genre_lists.selectExpr(
        "movie_key",
        "greatest(size(listed), 1) AS genres",
        "explode_outer(listed) AS genre",
    ).fillna(UNKNOWN_GENRE, ["genre"])
    return (
        aggregate_by_movie_and_year(fact)
        .join(genres, "movie_key")
        .groupBy("genre", "year")
        .agg(*group_sum_exprs(), F.expr("sum(ratings / genres) AS allocated_ratings"))
        .withColumn("mean_rating", weighted_mean_rating())
        .select(
            "genre", "year", "movies", "ratings", "allocated_ratings", "mean_rating"
        )
    )


def _rating_share(partition_col: str) -> Column:
    return safe_divide(
        "ratings", f"sum(ratings) OVER (PARTITION BY {partition_col})"
    ).alias("rating_share")
