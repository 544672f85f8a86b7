"""Gradient-boosted trees with logistic loss, for a dense feature matrix of bounded size.

The trees are oblivious: all nodes at a level share the same split. This is a strong regularizer when labels are
scarce, and scoring a batch takes only a few vectorized comparisons.
"""

from dataclasses import dataclass

import numpy as np

TREES = 80
DEPTH = 3
LEARNING_RATE = 0.15
LEAF_PENALTY = 2.0

# Minimum gain required to split a level: about two standard errors, squared.
MIN_GAIN = 4.0

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Oblivious tree ensemble. Level l of tree t splits on feature ``features[t, l]`` > ``thresholds[t, l]``."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each sample."""
        leaf_indices = (samples[:, self.features] > self.thresholds) @ (
            1 << np.arange(self.features.shape[1])
        )
        return self.bias + self.leaves[np.arange(len(self.leaves)), leaf_indices].sum(
            axis=1
        )


def fit_trees(samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Fit the ensemble with histogram-based Newton boosting, sampling a random half of the features per tree."""
    num_features = samples.shape[1]
    rng = np.random.default_rng(0)
    bin_edges = np.array([_compute_split_thresholds(column) for column in samples.T])
    bins = np.array(
        [
            np.searchsorted(bin_edges[feature], samples[:, feature])
            for feature in range(num_features)
        ]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    features = np.zeros((TREES, DEPTH), int)
    thresholds = np.zeros((TREES, DEPTH))
    leaves = np.zeros((TREES, 2**DEPTH))
    for tree in range(TREES):
        probabilities = 1 / (1 + np.exp(-margins))
        derivatives = labels - probabilities, probabilities * (1 - probabilities)
        candidates, leaf_indices = rng.permutation(num_features)[
            : (num_features + 1) // 2
        ], np.zeros(len(labels), int)
        for level in range(DEPTH):
            gains = np.array(
                [
                    _compute_split_gains(
                        leaf_indices * _BINS + bins[feature], derivatives, 2**level
                    )
                    for feature in candidates
                ]
            )
            best_index, best_bin = np.unravel_index(gains.argmax(), gains.shape)
            features[tree, level], thresholds[tree, level] = (
                candidates[best_index],
                bin_edges[candidates[best_index], best_bin],
            )
            leaf_indices += (bins[candidates[best_index]] > best_bin) << level
        residual_sum, hessian_sum = (
            np.bincount(leaf_indices, values, 2**DEPTH) for values in derivatives
        )
        leaves[tree] = LEARNING_RATE * residual_sum / (hessian_sum + LEAF_PENALTY)
        margins += leaves[tree, leaf_indices]
    return BoostedTrees(bias, features, thresholds, leaves)


def _compute_split_thresholds(values: np.ndarray) -> np.ndarray:
    """Pick thresholds evenly from the midpoints between distinct values. The last is infinity, meaning no split."""
    unique_values = np.unique(values)
    midpoints = np.append((unique_values[1:] + unique_values[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _BINS).round().astype(int)]


def _compute_split_gains(
    bin_indices: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray], num_nodes: int
) -> np.ndarray:
    """Score each split of a feature, summed over a level's nodes. All but the last (no split) incur ``MIN_GAIN``."""
    histograms = np.array(
        [np.bincount(bin_indices, values, num_nodes * _BINS) for values in derivatives]
    )
    residual_sum, hessian_sum = histograms.reshape(2, num_nodes, _BINS).cumsum(axis=2)
    left_gain = residual_sum**2 / (hessian_sum + LEAF_PENALTY)
    right_gain = (residual_sum[:, -1:] - residual_sum) ** 2 / (
        hessian_sum[:, -1:] - hessian_sum + LEAF_PENALTY
    )
    return (left_gain + right_gain).sum(axis=0) - MIN_GAIN * (
        np.arange(_BINS) < _BINS - 1
    )
