"""Movie reception metrics computed from individual ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import to_micros
from reelmart.operators.events import get_distinct_valid_ratings
from reelmart.scaling.joins import join_lookup
from reelmart.scaling.ranking import top_per_group
from reelmart.scaling.running import (
    BLOCK_COLUMN,
    split_skewed_groups,
    interpolated_quantile,
    with_running_columns,
)
from reelmart.sources.scratch import ScratchTable


def get_latest_ratings_with_previous(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie, along with the previous rating, if any."""
    group_cols = ["user_id", "movie_id"]
    order_cols = ["event_sec", "rating"]
    blocks = split_skewed_groups(
        get_distinct_valid_ratings(ratings), group_cols, order_cols
    )
    return (
        with_running_columns(
            blocks,
            group_cols,
            order_cols,
            {"version": F.lit(1)},
            {"replaced": F.col("rating")},
        )
        .groupBy(group_cols)
        .agg(
            F.expr("max_by(rating, version) AS rating"),
            F.expr("max(event_sec) AS event_sec"),
            F.expr("max_by(replaced, version) AS previous_rating"),
            F.expr("min(event_sec) AS first_sec"),
            F.expr("count(*) AS versions"),
        )
    )


def rank_movies_by_genre(
    latest_ratings: DataFrame, genres: DataFrame, min_raters: int = 20, top_n: int = 25
) -> DataFrame:
    """Return the top movies per genre by Bayesian average rating.

    The prior is the global mean rating, weighted as ``min_raters`` additional ratings.
    """
    movie_totals = ScratchTable(
        latest_ratings.groupBy("movie_id").agg(
            F.expr("count(*) AS raters"),
            (F.sum(to_micros("rating")) / 1e6).alias("stars"),
        ),
        overall_mean="sum(stars) / sum(raters)",
    )
    candidates = (
        movie_totals.rows.filter(f"raters >= {min_raters:d}")
        .join(genres, "movie_id")
        .withColumn("overall_mean", F.lit(movie_totals.figures["overall_mean"]))
        .selectExpr(
            "*",
            "stars / raters AS mean_rating",
            f"(stars + {min_raters} * overall_mean) / (raters + {min_raters}) AS score",
        )
    )
    top_movies = top_per_group(
        candidates, ["primary_genre"], [F.desc("score"), "movie_id"], top_n
    )
    return top_movies.select(
        "primary_genre", "place", "movie_id", "raters", "mean_rating", "score"
    )


def compute_rating_distribution(latest_ratings: DataFrame) -> DataFrame:
    """Compute each movie's rating mean, stddev, exact quartiles, histogram and polarization.

    All statistics are derived from counts per movie and rating value, so the cost after that
    aggregation does not grow with the number of raters.
    """
    rating_counts = latest_ratings.groupBy("movie_id", "rating").agg(
        F.expr("count(*) AS votes")
    )
    blocks = split_skewed_groups(rating_counts, ["movie_id"], ["rating"])
    movie_totals = blocks.groupBy("movie_id").agg(
        F.expr("sum(votes) AS raters"),
        F.expr("sum(rating * votes) / sum(votes) AS mean_rating"),
    )
    ranked = with_running_columns(
        blocks, ["movie_id"], ["rating"], totals={"rank": F.col("votes")}
    )
    quartiles = {"p25": 0.25, "median_rating": 0.5, "p75": 0.75}
    bins = [
        f"sum(if(ceil(rating * 2) = {half_stars}, votes, 0))"
        for half_stars in range(1, 11)
    ]
    variance_sql = "try_divide(sum(votes * pow(rating - mean_rating, 2)), raters - 1)"
    min_tail_count_sql = (
        "least(sum(if(rating <= 2, votes, 0)), sum(if(rating >= 4, votes, 0)))"
    )
    return (
        join_lookup(ranked, movie_totals, "movie_id")
        .groupBy(movie_totals.columns)
        .agg(
            F.expr(f"sqrt({variance_sql}) AS stddev_rating"),
            *[
                interpolated_quantile(
                    "rating", "votes", "rank", "raters", fraction
                ).alias(name)
                for name, fraction in quartiles.items()
            ],
            F.expr(f"array({', '.join(bins)}) AS histogram"),
            F.expr(f"2 * {min_tail_count_sql} / raters AS polarization"),
        )
    )


def join_ratings_as_of_tag_time(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each tag with the user's rating and the movie's mean rating as of the tag time.

    Tags and ratings are unioned and ordered by event time, with ratings first within a second.
    Each tag takes the running values at its row, which avoids a range join to earlier ratings.
    """
    user_movie_cols = ["user_id", "movie_id"]
    movie_cols = ["movie_id"]
    order_cols = ["event_sec", "is_tag", "rating", "user_id", "tag"]
    tag_events = tags.selectExpr(
        *user_movie_cols, "tag", "event_sec", "true AS is_tag"
    ).distinct()
    rating_events = get_distinct_valid_ratings(ratings).selectExpr(
        "*", "false AS is_tag"
    )

    all_events = rating_events.unionByName(tag_events, allowMissingColumns=True)
    movie_blocks = split_skewed_groups(all_events, movie_cols, order_cols)
    running_totals = {
        "crowd_ratings": F.expr("int(NOT is_tag)"),
        "crowd_stars": F.col("rating"),
    }
    tags_with_totals = (
        with_running_columns(
            movie_blocks, movie_cols, order_cols, totals=running_totals
        )
        .filter("is_tag")
        .drop(BLOCK_COLUMN)
    )

    tagged_pairs = movie_blocks.filter("is_tag").select(user_movie_cols).distinct()
    rating_rows = movie_blocks.filter("NOT is_tag").select(rating_events.columns)
    tagger_ratings = join_lookup(rating_rows, tagged_pairs, user_movie_cols, "semi")
    tagger_events = tags_with_totals.unionByName(
        tagger_ratings, allowMissingColumns=True
    )
    user_movie_blocks = split_skewed_groups(tagger_events, user_movie_cols, order_cols)
    rating_struct = F.expr("if(is_tag, NULL, struct(rating, event_sec))")
    return (
        with_running_columns(
            user_movie_blocks,
            user_movie_cols,
            order_cols,
            previous={"own": rating_struct},
        )
        .filter("is_tag")
        .selectExpr(
            *user_movie_cols,
            "tag",
            "event_sec",
            "own.rating AS own_rating",
            "own.event_sec AS own_rating_sec",
            "crowd_ratings",
            "try_divide(crowd_stars, crowd_ratings) AS crowd_mean",
        )
    )
