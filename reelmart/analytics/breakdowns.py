"""Metrics broken down by attributes of the published movie dimension."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.analytics.trends import (
    group_sum_exprs,
    summary_metric_columns,
    aggregate_by_movie_and_year,
)
from reelmart.functions.dates import decade_of
from reelmart.functions.measures import (
    fact_sum_exprs,
    merge_fact_sum_exprs,
    weighted_mean_rating,
)
from reelmart.scaling.joins import join_lookup
from reelmart.scaling.running import (
    split_skewed_groups,
    interpolated_quantile,
    with_running_columns,
)


def build_subtotal_cube(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Build a cube of subtotals over genre, language, release decade and year.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with values 8, 4, 2 and 1 respectively.
    Each movie has a single value for each of the first three, so with one row per year plus an
    all-years row, a plain row count gives the exact distinct movie count.
    """
    attributes = dim_movie.select(
        "movie_key",
        "primary_genre",
        F.expr("tmdb_original_language AS original_language"),
        decade_of("release_year").alias("release_decade"),
    )
    dim_cols = attributes.columns[1:]
    grouping_sets = [
        cols
        for size in range(len(dim_cols) + 1)
        for cols in combinations(dim_cols, size)
    ]
    return (
        aggregate_by_movie_and_year(fact)
        .withColumn("year", F.expr("explode(array(year, NULL))"))
        .groupBy("movie_key", "year")
        .agg(*merge_fact_sum_exprs())
        .join(attributes, "movie_key")
        .groupingSets([[*cols, "year"] for cols in grouping_sets], *dim_cols, "year")
        .agg(F.expr("grouping_id() AS facets_rolled_up"), *group_sum_exprs())
        .select(
            F.expr("int(facets_rolled_up) + int(year IS NULL) AS rolled_up"),
            *dim_cols,
            "year",
            *summary_metric_columns(),
        )
    )


def aggregate_by_director(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Return each director's metrics, release year range and most rated movie.

    Directors with the same name are grouped together.
    """
    return (
        _aggregate_by_movie(fact)
        .join(dim_movie.filter("director_name IS NOT NULL"), "movie_key")
        .groupBy("director_name")
        .agg(
            *group_sum_exprs(),
            F.expr("avg(imdb_avg_rating) AS mean_imdb_rating"),
            F.expr("min(release_year) AS first_year"),
            F.expr("max(release_year) AS last_year"),
            F.expr("min_by(movie_key, struct(-ratings, movie_key)) AS top_movie_key"),
        )
        .select(
            "director_name",
            *summary_metric_columns(),
            "mean_imdb_rating",
            "first_year",
            "last_year",
            "top_movie_key",
        )
    )


def compute_score_agreement(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Compare audience ratings with IMDb and TMDB scores by genre, on a 10-point scale."""
    scores = (
        _aggregate_by_movie(fact)
        .select("movie_key", (weighted_mean_rating() * 2).alias("own"))
        .join(dim_movie, "movie_key")
        .selectExpr(
            "primary_genre",
            "own",
            "stack(2, 'imdb', imdb_avg_rating, 'tmdb', tmdb_vote_average) AS (source, outside)",
        )
        .filter("own IS NOT NULL AND outside > 0")
    )
    can_correlate_sql = (
        "count(*) >= 3 AND min(own) < max(own) AND min(outside) < max(outside)"
    )
    pearson_sql = (
        "try_divide(covar_pop(own, outside), stddev_pop(own) * stddev_pop(outside))"
    )
    return scores.groupBy("source", "primary_genre").agg(
        F.expr("count(*) AS movies"),
        F.expr("avg(own) AS own_mean"),
        F.expr("avg(outside) AS outside_mean"),
        F.expr("avg(abs(own - outside)) AS mean_abs_gap"),
        F.expr(f"if({can_correlate_sql}, {pearson_sql}, NULL) AS correlation"),
    )


def aggregate_returns_by_producer(dim_movie: DataFrame) -> DataFrame:
    """Aggregate budget, revenue and return ratio by production company and by country.

    Only movies with a positive budget and revenue are included. The median is exact. A single
    country may account for most movies, so they are ranked in blocks to handle the skew.
    """
    movies = (
        dim_movie.filter("tmdb_budget > 0 AND tmdb_revenue > 0")
        .selectExpr(
            "tmdbId",
            "tmdb_budget AS budget",
            "tmdb_revenue AS revenue",
            "tmdb_primary_company AS company",
            "tmdb_primary_country AS country",
        )
        .distinct()
    )
    unpivoted = movies.selectExpr(
        "stack(2, 'company', company, 'country', country) AS (facet, name)",
        "revenue / budget AS ratio",
        "tmdbId",
        "budget",
        "revenue",
    )
    group_cols = ["facet", "name"]
    order_cols = ["ratio", "tmdbId"]
    blocks = split_skewed_groups(unpivoted, group_cols, order_cols)
    ranked = with_running_columns(
        blocks, group_cols, order_cols, totals={"rank": F.lit(1)}
    )
    group_sizes = blocks.groupBy(group_cols).agg(F.expr("count(*) AS films"))
    return (
        join_lookup(ranked, group_sizes, group_cols, null_safe=True)
        .groupBy(*group_cols, "films")
        .agg(
            F.expr("try_sum(budget) AS total_budget"),
            F.expr("try_sum(revenue) AS total_revenue"),
            F.expr("sum(double(revenue)) / sum(double(budget)) AS return_ratio"),
            interpolated_quantile("ratio", "1", "rank", "films", 0.5).alias(
                "median_ratio"
            ),
            F.expr("count_if(revenue > budget) AS profitable_films"),
        )
    )


def _aggregate_by_movie(fact: DataFrame) -> DataFrame:
    return fact.groupBy("movie_key").agg(*fact_sum_exprs())
