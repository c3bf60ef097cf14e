"""Detect bot-like or manipulative accounts and compute movie ratings that exclude them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.events import clean_tags, current_ratings, union_events
from reelmart.scaling.joins import join_lookup
from reelmart.scaling.spreading import repartition_by_key
from reelmart.settings import MAX_RATING, MIN_RATING
from reelmart.sources.scratch import materialize

# Humans rarely rate or tag two different movies within this many seconds.
TIME_BUCKET_SECONDS = 5
# A minimum or maximum rating is an outlier if it is at least this far from the other raters' mean.
RATING_DEVIATION_THRESHOLD = 0.75
# Pseudocount added to each signal's denominator, so short histories count as weak evidence.
SMOOTHING_COUNT = 3
# Maximum score from each signal alone. Genuine fans also give extreme ratings and repeat tags.
SIGNAL_WEIGHTS = {"rushed_share": 0.95, "pushed_share": 0.45, "same_tag_share": 0.45}
SUSPICION_THRESHOLD = 0.6


def score_accounts(
    ratings: DataFrame, tags: DataFrame, latest_ratings: DataFrame | None = None
) -> DataFrame:
    """Return each user's three signals, ``suspicion`` score (0 to 1) and ``suspicious`` flag.

    The signals are the fractions of the user's movies that were rated or tagged in bursts, given an
    extreme rating far from the other raters' mean, or given the user's most frequent tag.
    Pass ``latest_ratings`` if they are already materialized, to avoid recomputing them.
    """
    if latest_ratings is None:
        latest_ratings = materialize(current_ratings(ratings).drop("event_sec"))
    signals = (
        _compute_burst_signal(union_events(ratings, tags))
        .join(_compute_rating_deviation_signal(latest_ratings), "user_id", "left")
        .join(_compute_tag_repetition_signal(clean_tags(tags)), "user_id", "left")
        .fillna(0, list(SIGNAL_WEIGHTS))
    )
    benign_score = " * ".join(
        f"(1 - {weight}d * {name})" for name, weight in SIGNAL_WEIGHTS.items()
    )
    return signals.selectExpr("*", f"1 - {benign_score} AS suspicion").selectExpr(
        "*", f"suspicion >= {SUSPICION_THRESHOLD} AS suspicious"
    )


def compute_trusted_scores(latest_ratings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each movie's rater counts and its mean rating with and without suspicious accounts."""
    flagged_users = materialize(
        accounts.filter("suspicious").select("user_id", "suspicious")
    )
    return (
        join_lookup(latest_ratings, flagged_users, "user_id", "left")
        .groupBy("movie_id")
        .agg(
            F.expr("count(*) AS raters"),
            F.expr("avg(rating) AS mean_rating"),
            F.expr("count(suspicious) AS suspicious_raters"),
            F.expr("avg(rating) FILTER (WHERE suspicious IS NULL) AS trusted_rating"),
        )
    )


def _compute_burst_signal(events: DataFrame) -> DataFrame:
    burst_movie_count = "sum(if(movies > 1, movies, 0))"
    return (
        repartition_by_key(events, "user_id")
        .groupBy("user_id", F.expr(f"event_sec div {TIME_BUCKET_SECONDS} AS moment"))
        .agg(F.expr("count(DISTINCT movie_id) AS movies"), F.expr("count(*) AS events"))
        .groupBy("user_id")
        .agg(
            F.expr("sum(events) AS events"),
            F.expr(
                f"{burst_movie_count} / (sum(movies) + {SMOOTHING_COUNT}) AS rushed_share"
            ),
        )
    )


def _compute_rating_deviation_signal(latest_ratings: DataFrame) -> DataFrame:
    movie_totals = latest_ratings.groupBy("movie_id").agg(
        F.expr("count(*) AS raters"), F.expr("sum(rating) AS stars")
    )
    others_mean = "try_divide(stars - rating, raters - 1)"
    is_outlier = f"rating IN ({MIN_RATING}, {MAX_RATING}) AND abs(rating - {others_mean}) >= {RATING_DEVIATION_THRESHOLD}"
    with_totals = join_lookup(latest_ratings, materialize(movie_totals), "movie_id")
    return (
        repartition_by_key(
            with_totals.selectExpr("user_id", f"{is_outlier} AS pushed"), "user_id"
        )
        .groupBy("user_id")
        .agg(
            F.expr(f"count_if(pushed) / (count(*) + {SMOOTHING_COUNT}) AS pushed_share")
        )
    )


def _compute_tag_repetition_signal(tags: DataFrame) -> DataFrame:
    return (
        repartition_by_key(tags, "user_id")
        .groupBy("user_id", "tag")
        .agg(F.expr("count(DISTINCT movie_id) AS movies"))
        .groupBy("user_id")
        .agg(
            F.expr(
                f"(max(movies) - 1) / (sum(movies) + {SMOOTHING_COUNT}) AS same_tag_share"
            )
        )
    )
