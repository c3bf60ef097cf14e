"""Bias model: rating = global mean + user bias + movie bias."""

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.models.holdout import Split
from reelmart.scaling.joins import join_sized_lookup, join_lookup
from reelmart.scaling.spreading import repartition_by_key
from reelmart.settings import MAX_RATING, MIN_RATING
from reelmart.sources.scratch import ScratchTable


class BiasModel(NamedTuple):
    """A fitted bias model. ``movies`` also includes ``raters`` and unadjusted ``mean_rating``."""

    mean: float
    users: DataFrame
    movies: DataFrame


def fit_bias_model(ratings: DataFrame, reg_param: float, tolerance: float) -> BiasModel:
    """Fit user and movie biases by alternating least squares with L2 penalty ``reg_param``.

    Each iteration solves for the user biases, then the movie biases. Training stops once every
    movie bias is guaranteed to be within ``tolerance`` stars of the optimum. The error is bounded
    by the largest ratio of a movie's remaining gradient to its ``anchor``: its effective
    regularization strength, both direct and through its raters.

    Ratings stay partitioned by user, so when the movies can be broadcast, an iteration shuffles
    only one partial sum per movie and task.
    """
    rating_rows = ratings.select("user_id", "movie_id", "rating")
    ratings_table = ScratchTable(rating_rows, mean="nvl(avg(rating), 0)")
    mean = ratings_table.figures["mean"]
    user_window = "OVER (PARTITION BY user_id)"
    deviations = repartition_by_key(
        ratings_table.rows, "user_id", growth=0.25
    ).selectExpr(
        "user_id",
        "movie_id",
        f"rating - {mean}d AS deviation",
        f"count(*) {user_window} AS rated",
    )
    deviations.persist(StorageLevel.DISK_ONLY)
    movies = ScratchTable(
        deviations.groupBy("movie_id").agg(
            F.expr("count(*) AS raters"),
            F.expr(f"{mean}d + sum(deviation) / count(*) AS mean_rating"),
            F.expr(f"sum(deviation) / (count(*) + {reg_param}d) AS movie_offset"),
            F.expr(
                f"{reg_param}d + sum({reg_param}d / (rated + {reg_param}d)) AS anchor"
            ),
        )
    )
    user_offset = (
        f"sum(deviation - guess) {user_window} / (rated + {reg_param}d) AS user_offset"
    )
    shift = 0.0
    while True:
        estimates = movies.rows.withColumn("guess", F.expr(f"movie_offset + {shift}d"))
        fitted = join_sized_lookup(
            deviations, estimates.select("movie_id", "guess"), movies.size, "movie_id"
        ).selectExpr("*", user_offset)
        residual_sums = fitted.groupBy("movie_id").agg(
            F.expr("sum(deviation - user_offset) AS merit")
        )
        updated = ScratchTable(
            estimates.join(residual_sums, "movie_id")
            .withColumn("movie_offset", F.expr(f"merit / (raters + {reg_param}d)"))
            .drop("merit"),
            error=f"nvl(max(abs(movie_offset - guess) * (raters + {reg_param}d) / anchor), 0)",
            # Convergence is slowest in the direction that raises all movie biases and lowers all
            # user biases, so compute the optimal step in that direction in closed form.
            shift=f"sum((movie_offset - guess) * (raters + {reg_param}d - anchor)) / sum(anchor)",
        )
        previous = movies
        movies = updated
        shift = updated.figures["shift"]
        if movies.figures["error"] <= tolerance:
            deviations.unpersist()
            users = fitted.groupBy("user_id").agg(
                F.expr("max(user_offset) AS user_offset")
            )
            return BiasModel(mean, users, movies.rows.drop("anchor", "guess"))
        previous.discard()


def compute_debiased_scores(
    latest_ratings: DataFrame, reg_param: float = 10
) -> DataFrame:
    """Return each movie's mean rating and its rating adjusted for user bias."""
    model = fit_bias_model(latest_ratings, reg_param, tolerance=4e-4)
    return model.movies.selectExpr(
        "movie_id",
        "raters",
        "mean_rating",
        f"{model.mean}d + movie_offset AS adjusted_rating",
    )


def predict_held_out(split: Split, reg_param: float = 3) -> tuple[DataFrame, dict]:
    """Predict held-out ratings. Also returns the RMSE of the model and a movie-mean baseline."""
    model = fit_bias_model(split.training, reg_param, tolerance=0.1)
    estimate = f"{model.mean}d + nvl(user_offset, 0) + nvl(movie_offset, 0)"
    with_user_bias = split.held_out.join(model.users, "user_id", "left")
    predictions = ScratchTable(
        join_lookup(with_user_bias, model.movies, "movie_id", "left").selectExpr(
            "user_id",
            "movie_id",
            "rating AS actual_rating",
            f"least(greatest({estimate}, {MIN_RATING}d), {MAX_RATING}d) AS predicted_rating",
            f"nvl(mean_rating, {model.mean}d) AS baseline",
        ),
        model_rmse="sqrt(avg(pow(predicted_rating - actual_rating, 2)))",
        baseline_rmse="sqrt(avg(pow(baseline - actual_rating, 2)))",
    )
    return predictions.rows.drop("baseline"), predictions.figures
