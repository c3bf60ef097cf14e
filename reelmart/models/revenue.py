"""Box office revenue prediction from a movie's budget, votes and popularity."""

from pyspark.sql import DataFrame

from reelmart.models.regression import fit_prediction_sql, compute_moments_by_fold
from reelmart.operators.details import flatten_payload
from reelmart.sources.scratch import ScratchTable

NUM_FOLDS = 5
# The predicted ln(revenue / budget) is clipped to plus or minus this value.
MAX_LOG_RETURN = 10

# Missing or invalid values are imputed as zero; the vote features also get missing indicators.
FEATURES = [
    "ln(budget)",
    "if(vote_count > 0, ln(vote_count), 0)",
    "if(vote_count > 0, 0, 1)",
    "if(vote_average > 0 AND vote_average <= 10, vote_average, 0)",
    "if(vote_average > 0 AND vote_average <= 10, 0, 1)",
    "if(popularity > 0, log1p(popularity), 0)",
]


def estimate_revenues(documents: DataFrame) -> tuple[DataFrame, dict]:
    """Estimate the revenue of every movie with a budget.

    Movies with known revenue get out-of-fold predictions. Also returns the log-scale RMSE of the
    model and of a baseline that assumes a constant return on budget.
    """
    fields = flatten_payload(
        documents, "budget", "revenue", "vote_count", "vote_average", "popularity"
    )
    movies = ScratchTable(
        fields.filter("budget > 0").selectExpr(
            "* EXCEPT (revenue)",
            "if(revenue > 0, revenue, NULL) AS actual_revenue",
            f"if(revenue > 0, pmod(xxhash64(tmdb_id), {NUM_FOLDS}), NULL) AS fold",
        ),
        known="count(actual_revenue)",
    )
    log_return = "ln(actual_revenue / budget)"
    moments = compute_moments_by_fold(
        movies.rows.filter("fold IS NOT NULL"), FEATURES, log_return, "fold"
    )

    def fit_excluding_fold(fold: int | None) -> str:
        return fit_prediction_sql(
            [moments[n] for n in sorted(moments) if n != fold], FEATURES
        )

    fold_cases = " ".join(
        f"WHEN {fold} THEN {fit_excluding_fold(fold)}" for fold in range(NUM_FOLDS)
    )
    estimate = f"CASE fold {fold_cases} ELSE {fit_excluding_fold(None)} END"
    revenue = f"budget * exp(least(greatest({estimate}, -{MAX_LOG_RETURN}), {MAX_LOG_RETURN}))"
    has_other_labels = f"{movies.figures['known']} > int(fold IS NOT NULL)"
    predictions = ScratchTable(
        movies.rows.selectExpr(
            "tmdb_id",
            "budget",
            "actual_revenue",
            f"if({has_other_labels}, {revenue}, NULL) AS predicted_revenue",
        ),
        model_error="sqrt(avg(pow(ln(predicted_revenue / actual_revenue), 2)))",
        baseline_error=f"stddev_pop({log_return})",
    )
    movies.discard()
    return predictions.rows, predictions.figures
