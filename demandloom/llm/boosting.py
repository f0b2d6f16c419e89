"""Gradient-boosted trees for binary classification, evaluated in Spark as a single column expression.

The trees are oblivious (symmetric): all nodes at a level share the same split. Each tree therefore reduces to a few
comparisons and one array lookup, which keeps the generated code short.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_L2_REGULARIZATION = 1.0


class ObliviousTree(NamedTuple):
    """A tree with (feature, threshold) splits in ``questions``, whose outcomes form the bits of the leaf index."""

    questions: tuple[tuple[int, float], ...]
    leaves: tuple[float, ...]


class AggregatedExamples(NamedTuple):
    """Distinct feature vectors with their total and positive example counts."""

    features: np.ndarray
    examples: np.ndarray
    positives: np.ndarray


def fit_trees(
    data: AggregatedExamples, n_trees: int, depth: int, learning_rate: float
) -> list[ObliviousTree]:
    """Fit trees sequentially, each with one Newton step on the logistic loss."""
    trees, margins = [], np.zeros(len(data.examples))
    feature_bins = [
        np.unique(column, return_inverse=True) for column in data.features.T
    ]
    for _ in range(n_trees):
        gradients, hessians = _compute_loss_derivatives(margins, data)
        leaf_ids, splits = np.zeros(len(margins), np.int64), []
        for _ in range(depth):
            gains = [
                _compute_split_gains(
                    leaf_ids, bin_ids, len(values), gradients, hessians
                )
                for values, bin_ids in feature_bins
            ]
            feature = int(np.argmax([gain.max() for gain in gains]))
            threshold = float(feature_bins[feature][0][gains[feature].argmax()])
            splits.append((feature, threshold))
            leaf_ids = 2 * leaf_ids + (data.features[:, feature] > threshold)
        grad_sums, hess_sums = (
            np.bincount(leaf_ids, weights, 2**depth)
            for weights in (gradients, hessians)
        )
        leaf_values = -learning_rate * grad_sums / (hess_sums + _L2_REGULARIZATION)
        margins += leaf_values[leaf_ids]
        trees.append(ObliviousTree(tuple(splits), tuple(leaf_values.tolist())))
    return trees


def predict_margins(trees: Sequence[ObliviousTree], features: np.ndarray) -> np.ndarray:
    """Return the raw margin (the sum of the tree outputs) for each feature vector."""
    margins = np.zeros(len(features))
    for tree in trees:
        indexed_splits = enumerate(reversed(tree.questions))
        leaf_ids = sum(
            (features[:, feature] > threshold) << bit
            for bit, (feature, threshold) in indexed_splits
        )
        margins += np.array(tree.leaves)[leaf_ids]
    return margins


def margin_column(
    trees: Sequence[ObliviousTree], feature_columns: Sequence[str]
) -> Column:
    """Build the Spark expression equivalent to ``predict_margins`` over ``feature_columns``."""
    terms = []
    for tree in trees:
        indexed_splits = enumerate(reversed(tree.questions))
        leaf_id_sql = " + ".join(
            f"IF({feature_columns[f]} > {threshold!r}D, {1 << bit}, 0)"
            for bit, (f, threshold) in indexed_splits
        )
        terms.append(
            f"get(array({', '.join(f'{value!r}D' for value in tree.leaves)}), {leaf_id_sql})"
        )
    return F.expr(" + ".join(terms) or "0D")


def fit_calibration(
    margins: np.ndarray, data: AggregatedExamples
) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept that map held-out margins to log odds."""
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    identity_coefs = np.array([1.0, 0.0])
    coefs = identity_coefs.copy()
    for _ in range(100):
        gradients, hessians = _compute_loss_derivatives(design_matrix @ coefs, data)
        hessian_matrix = design_matrix.T @ (
            design_matrix * hessians[:, None]
        ) + _L2_REGULARIZATION * np.eye(2)
        coefs -= np.clip(
            np.linalg.solve(
                hessian_matrix,
                design_matrix.T @ gradients
                + _L2_REGULARIZATION * (coefs - identity_coefs),
            ),
            -0.1,
            0.1,
        )
    return float(coefs[0]), float(coefs[1])


def find_precision_threshold(
    probabilities: np.ndarray, data: AggregatedExamples, min_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that reaches ``min_precision``, or a value above 1 if none does."""
    for threshold in np.linspace(0.5, 1, 101):
        selected = probabilities >= threshold
        if (
            selected.any()
            and data.positives[selected].sum()
            >= min_precision * data.examples[selected].sum()
        ):
            return float(threshold)
    return 2.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_loss_derivatives(
    logits: np.ndarray, data: AggregatedExamples
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = sigmoid(logits)
    return (
        data.examples * probabilities - data.positives,
        data.examples * probabilities * (1 - probabilities),
    )


def _compute_split_gains(
    leaf_ids: np.ndarray,
    bin_ids: np.ndarray,
    n_bins: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Compute the gain from splitting all leaves at each candidate threshold of one feature."""
    hist_indices = leaf_ids * n_bins + bin_ids
    hist_size = (leaf_ids.max() + 1) * n_bins
    histograms = (
        np.bincount(hist_indices, weights, hist_size).reshape(-1, n_bins)
        for weights in (gradients, hessians)
    )
    left_grad, left_hess = (histogram.cumsum(axis=1) for histogram in histograms)
    right_gain = (left_grad[:, -1:] - left_grad) ** 2 / (
        left_hess[:, -1:] - left_hess + _L2_REGULARIZATION
    )
    return (left_grad**2 / (left_hess + _L2_REGULARIZATION) + right_gain).sum(axis=0)
