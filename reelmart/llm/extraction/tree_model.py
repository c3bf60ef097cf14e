"""A conditional random field over DOM trees, with exact inference by sum-product.

Each node has one binary variable: whether it contains any main text. A pairwise potential links it
to its parent, with log odds for each parent state that are linear in the node's features. Text
blocks also add unary evidence in proportion to their share of the page, so that a thousand short
comments carry no more weight than one long one.
"""

from dataclasses import dataclass

import numpy as np

from reelmart.llm.core.arrays import sizes_to_offsets
from reelmart.llm.extraction.features import Forest

# Weight matrix columns: parent without content, parent with content, and unary evidence.
UNDER_OTHER, UNDER_CONTENT, EVIDENCE = range(3)


@dataclass(frozen=True)
class TreeModel:
    """A tree-structured CRF with one row of weights per feature."""

    weights: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray, text_shares: np.ndarray
    ) -> np.ndarray:
        """Return the probability that each node contains main text, given its whole page."""
        return sum_product(forest, _log_odds(self.weights, features, text_shares))[0]

    @classmethod
    def fitted(
        cls,
        forest: Forest,
        features: np.ndarray,
        text_shares: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float = 0.3,
        tolerance: float = 1e-4,
    ) -> "TreeModel":
        """Fit a model by maximising the L2-regularised log-likelihood of the labels.

        The likelihood gradient is the observed statistics minus their expectation under the
        marginals. Steps are scaled by each potential's curvature and halved until the loss does not
        increase. Training stops when the relative improvement is at most ``tolerance``.
        """
        parent_labels = np.append(labels, True)[forest.parent]
        parent_states = np.column_stack([~parent_labels, parent_labels])

        def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            logits = _log_odds(weights, features, text_shares)
            marginals, conditionals, log_partition = sum_product(forest, logits)
            prior = _sigmoid(logits[:, :EVIDENCE])
            parent_probs = np.append(marginals, 1)[forest.parent]
            edge_log_probs = labels[:, None] * logits[:, :EVIDENCE] - np.logaddexp(
                0, logits[:, :EVIDENCE]
            )
            log_likelihood = (
                (parent_states * edge_log_probs).sum()
                + labels @ logits[:, EVIDENCE]
                - log_partition
            )
            expected = np.column_stack([1 - parent_probs, parent_probs]) * (
                conditionals - prior
            )
            observed = parent_states * (labels[:, None] - prior)
            residuals = [observed - expected, (labels - marginals) * text_shares]
            variances = [
                parent_states * prior * (1 - prior),
                marginals * (1 - marginals) * text_shares**2,
            ]
            loss = l2_penalty * (weights**2).sum() / 2 - log_likelihood
            return loss, np.column_stack(residuals), np.column_stack(variances)

        weights, ridge = np.zeros((features.shape[1], 3)), l2_penalty * np.eye(
            features.shape[1]
        )
        loss, residuals, variances = evaluate(weights)
        while True:
            gradient = features.T @ residuals - l2_penalty * weights
            hessians = [
                (features.T * variance) @ features + ridge for variance in variances.T
            ]
            step = np.column_stack(list(map(np.linalg.solve, hessians, gradient.T)))
            while (trial := evaluate(weights + step))[0] > loss:
                step /= 2
            weights += step
            if loss - trial[0] <= tolerance * loss:
                return cls(weights)
            loss, residuals, variances = trial


def sum_product(
    forest: Forest, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run upward and downward message passing on all trees at once, one level at a time.

    Returns each node's marginal, its probability conditioned on the page and each parent state,
    and the log partition function. Roots have a virtual parent fixed to the content state.
    """
    by_height = np.argsort(forest.height, kind="stable")
    levels = np.split(by_height, sizes_to_offsets(np.bincount(forest.height))[1:-1])
    # Log belief from each node's subtree, per state. The last row is the roots' virtual parent.
    beliefs = np.zeros((len(logits) + 1, 2))
    beliefs[:-1, 1] = logits[:, EVIDENCE]
    conditionals = np.empty((len(logits), 2))
    for nodes in levels:
        prior = logits[nodes, :EVIDENCE]
        other_belief = beliefs[nodes, :1]
        content_belief = beliefs[nodes, 1:]
        conditionals[nodes] = _sigmoid(prior + content_belief - other_belief)
        messages = np.logaddexp(other_belief, prior + content_belief) - np.logaddexp(
            0, prior
        )
        np.add.at(beliefs, forest.parent[nodes], messages)
    marginals = np.ones(len(logits) + 1)
    for nodes in reversed(levels):
        given_other, given_content = conditionals[nodes].T
        parent_probs = marginals[forest.parent[nodes]]
        marginals[nodes] = (
            1 - parent_probs
        ) * given_other + parent_probs * given_content
    return marginals[:-1], conditionals, beliefs[-1, 1]


def _log_odds(
    weights: np.ndarray, features: np.ndarray, text_shares: np.ndarray
) -> np.ndarray:
    logits = features @ weights
    logits[:, EVIDENCE] *= text_shares
    return logits


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
