"""RuleFit: extract conjunctive rules from boosted trees and fit their weights with the lasso.

Based on Friedman and Popescu, "Predictive learning via rule ensembles", 2008. All functions operate
on a bounded training sample.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MIN_LEAF_ROWS = 2
_TOLERANCE = 1e-6


class Condition(NamedTuple):
    """A split on the feature at index ``feature``: ``> threshold`` if ``above``, else ``<=``."""

    feature: int
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def holds(rule: Rule, features: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that satisfy every condition of the rule."""
    mask = np.ones(len(features), bool)
    for feature, above, threshold in rule:
        mask &= (features[:, feature] > threshold) == above
    return mask


def generate_tree_rules(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int
) -> list[Rule]:
    """Fit gradient-boosted trees and return their node paths, deduplicated by the rows they match.

    Each tree is fitted on a random half of the rows and features to diversify the rules.
    """
    rng = np.random.default_rng(0)
    num_rows, num_features = features.shape
    margins = np.full(num_rows, _log_odds(labels))
    rules: list[Rule] = []
    for _ in range(trees):
        probs = _sigmoid(margins)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        row_indices = rng.permutation(num_rows)[: (num_rows + 1) // 2]
        feature_indices = rng.permutation(num_features)[
            : (num_features + 1) // 2
        ].tolist()
        for rule, step in _nodes(
            (), features, residuals, hessians, row_indices, feature_indices, depth
        ):
            rules.append(rule)
            if step:
                margins += 0.1 * step * holds(rule, features)
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(filter(None, rules), key=len):
        mask = holds(rule, features)
        # A rule and its complement are equivalent in a model with an intercept.
        rules_by_mask.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    return list(rules_by_mask.values())


def fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit an L1-regularised logistic regression and return its intercept and weights.

    The objective is mean log loss plus ``penalty`` times the L1 norm of the weights. Each Newton
    step is solved by coordinate descent, then halved until it does not increase the objective.
    """
    if not rule_matrix.shape[1]:
        return _log_odds(labels), np.zeros(0)
    _, first_indices, inverse_indices, counts = np.unique(
        np.packbits(rule_matrix, axis=1), True, True, True, axis=0
    )
    design = np.column_stack([np.ones(len(first_indices)), rule_matrix[first_indices]])
    sample_weights = counts / len(labels)
    targets = np.bincount(inverse_indices, labels) / counts
    penalties = np.append(0.0, np.full(rule_matrix.shape[1], penalty))

    def objective(weights: np.ndarray) -> float:
        margins = design @ weights
        return sample_weights @ (
            np.logaddexp(0, margins) - targets * margins
        ) + penalties @ abs(weights)

    weights, improvement = np.zeros(design.shape[1]), np.inf
    while improvement > _TOLERANCE:
        probs = _sigmoid(design @ weights)
        previous_loss = objective(weights)
        gradient = design.T @ (sample_weights * (probs - targets))
        hessian = (
            design.T * (sample_weights * np.maximum(probs * (1 - probs), 1e-5))
        ) @ design
        step = _coordinate_descent(weights, gradient, hessian, penalties) - weights
        while objective(weights + step) > previous_loss:
            step /= 2
        weights += step
        improvement = previous_loss - objective(weights)
    return float(weights[0]), weights[1:]


def _nodes(
    path: Rule,
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    row_indices: np.ndarray,
    feature_indices: list[int],
    depth: int,
) -> Iterator[tuple[Rule, float]]:
    """Grow a regression tree from ``path``, yielding each node's rule and Newton step (0 if internal)."""
    residual_sum = residuals[row_indices].sum()
    hessian_sum = hessians[row_indices].sum()
    best_score = residual_sum**2 / (hessian_sum + 1) + _TOLERANCE
    best_split = None
    for feature in (
        feature_indices if depth and len(row_indices) >= 2 * MIN_LEAF_ROWS else ()
    ):
        sorted_indices = row_indices[np.argsort(features[row_indices, feature])]
        values = features[sorted_indices, feature]
        split_indices = np.arange(MIN_LEAF_ROWS - 1, len(row_indices) - MIN_LEAF_ROWS)
        left_residual = np.cumsum(residuals[sorted_indices])[split_indices]
        left_hessian = np.cumsum(hessians[sorted_indices])[split_indices]
        scores = left_residual**2 / (left_hessian + 1) + (
            residual_sum - left_residual
        ) ** 2 / (hessian_sum - left_hessian + 1)
        scores[values[split_indices] == values[split_indices + 1]] = 0
        if scores.max() > best_score:
            split_index = split_indices[scores.argmax()]
            best_score = scores.max()
            best_split = (feature, float(values[split_index : split_index + 2].mean()))
    if best_split is None:
        yield path, residual_sum / (hessian_sum + 1)
        return
    yield path, 0.0
    feature, threshold = best_split
    for above in (False, True):
        other_conditions = [
            condition for condition in path if condition[:2] != (feature, above)
        ]
        child_path = tuple(
            sorted([*other_conditions, Condition(feature, above, threshold)])
        )
        child_indices = row_indices[
            (features[row_indices, feature] > threshold) == above
        ]
        yield from _nodes(
            child_path,
            features,
            residuals,
            hessians,
            child_indices,
            feature_indices,
            depth - 1,
        )


def _coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic by greedy coordinate descent."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    diagonal = hessian.diagonal()
    while True:
        unpenalised = weights * diagonal - gradient
        steps = (
            np.sign(unpenalised)
            * np.maximum(abs(unpenalised) - penalties, 0)
            / diagonal
            - weights
        )
        gains = diagonal * steps**2
        best_index = gains.argmax()
        if gains[best_index] < _TOLERANCE**2:
            return weights
        weights[best_index] += steps[best_index]
        gradient += steps[best_index] * hessian[best_index]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
