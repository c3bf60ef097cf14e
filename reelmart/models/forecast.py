"""Forecast each movie's rating count for the next quarter."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import month_index
from reelmart.models.regression import fit_prediction_sql, compute_moments_by_fold
from reelmart.sources.scratch import ScratchTable, materialize

HORIZON_MONTHS = 3
# Training snapshots are taken this many months before the cutoff. Each lead is at least the
# horizon, so all training labels precede the cutoff and no future data leaks in.
TRAINING_LEADS = (3, 6, 9, 12)

# Aggregates over a movie's monthly history; ``ago`` is the number of months before the snapshot.
HISTORY_AGGREGATES = {
    "last_month": "sum(if(ago = 1, rating_count, 0))",
    "previous_ratings": f"sum(if(ago BETWEEN 1 AND {HORIZON_MONTHS}, rating_count, 0))",
    "last_half_year": "sum(if(ago BETWEEN 1 AND 6, rating_count, 0))",
    "last_year": "sum(if(ago BETWEEN 1 AND 12, rating_count, 0))",
    "last_three_years": "sum(if(ago BETWEEN 1 AND 36, rating_count, 0))",
    "lifetime": "sum(if(ago >= 1, rating_count, 0))",
    "recent_tags": "sum(if(ago BETWEEN 1 AND 6, tag_count, 0))",
    "age_months": "max(ago)",
}
FEATURES = [f"log1p({name})" for name in HISTORY_AGGREGATES]


def forecast_ratings(
    monthly_fact: DataFrame, movies: DataFrame, cutoff: date, min_ratings: int = 20
) -> tuple[DataFrame, dict]:
    """Forecast rating counts from data before ``cutoff``, which must be the first day of a month.

    Also returns the RMSLE of the model and of a naive baseline that repeats the previous quarter.
    """
    if cutoff.day != 1:
        raise ValueError(
            "the fact is monthly, so the cutoff must be the first day of a month"
        )
    cutoff_month = month_index(str(cutoff.year * 100 + cutoff.month))
    snapshots = materialize(
        monthly_fact.join(
            movies.selectExpr("movie_id AS movie_key").distinct(), "movie_key", "semi"
        )
        .withColumn("lead", F.explode(F.lit([0, *TRAINING_LEADS])))
        .withColumn("ago", cutoff_month - F.col("lead") - month_index("month_key"))
        .groupBy("movie_key", "lead")
        .agg(
            *[
                F.expr(f"{agg_sql} AS {name}")
                for name, agg_sql in HISTORY_AGGREGATES.items()
            ],
            F.expr(
                f"sum(if(ago BETWEEN {1 - HORIZON_MONTHS} AND 0, rating_count, 0)) AS outcome"
            ),
        )
        .filter(f"lifetime >= {max(min_ratings, 1):d}")
    )
    moments = compute_moments_by_fold(
        snapshots.filter("lead > 0"), FEATURES, "log1p(outcome)"
    )
    prediction_sql = (
        fit_prediction_sql(moments.values(), FEATURES)
        if moments
        else "log1p(previous_ratings)"
    )
    forecasts = ScratchTable(
        snapshots.filter("lead = 0").selectExpr(
            "movie_key",
            "previous_ratings",
            "outcome AS actual_ratings",
            f"greatest(expm1({prediction_sql}), 0d) AS forecast_ratings",
        ),
        model_error="sqrt(avg(pow(log1p(forecast_ratings) - log1p(actual_ratings), 2)))",
        baseline_error="sqrt(avg(pow(log1p(previous_ratings) - log1p(actual_ratings), 2)))",
    )
    return forecasts.rows, forecasts.figures
