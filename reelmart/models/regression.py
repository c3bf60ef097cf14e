"""Linear regression for a small feature set, with single-pass cross-validation.

Spark sums the feature cross-products per fold. These are sufficient statistics for least squares,
so a fold is not rescanned for each model trained on it.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keeps the normal equations nonsingular when features are collinear or there are few rows.
RIDGE_PENALTY = 0.1


def compute_moments_by_fold(
    df: DataFrame, features: Sequence[str], label: str, fold: str = "0"
) -> dict[int, np.ndarray]:
    """Compute the Gram matrix of the intercept, features and label for each fold."""
    terms = ["1", *features, label]
    upper = np.triu_indices(len(terms))
    columns = [f"double({term}) AS x{i}" for i, term in enumerate(terms)]
    projected = df.selectExpr(f"{fold} AS fold", *columns)
    sums = projected.groupBy("fold").agg(
        *[F.expr(f"sum(x{i} * x{j})") for i, j in zip(*upper)]
    )
    moments = {}
    for fold_id, *values in sums.collect():
        matrix = np.zeros((len(terms), len(terms)))
        matrix[upper] = matrix.T[upper] = values
        moments[fold_id] = matrix
    return moments


def fit_prediction_sql(moments: Iterable[np.ndarray], features: Sequence[str]) -> str:
    """Fit a ridge model on the given folds and return its prediction SQL (zero if no folds)."""
    size = len(features) + 1
    total = sum(moments, np.zeros((size + 1, size + 1)))
    weights = np.linalg.solve(
        total[:size, :size] + RIDGE_PENALTY * np.eye(size), total[:size, size]
    )
    return " + ".join(
        f"{w:.17g}d * ({term})" for w, term in zip(weights, ["1", *features])
    )
