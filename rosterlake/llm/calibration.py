"""Isotonic calibration: fit a non-decreasing mapping from raw model scores to probabilities."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Calibration:
    """Piecewise-linear curve through the points (``scores``, ``rates``), constant outside their range."""

    scores: np.ndarray
    rates: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.rates)


def fit_calibration(
    scores: np.ndarray, positive_counts: np.ndarray, row_counts: np.ndarray
) -> Calibration:
    """Fit an isotonic curve to per-score positive and total counts using the pool adjacent violators algorithm.

    The scores should be out-of-sample predictions. With empty input, every probability is 0.
    """
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    pools = []
    for high, positives, size in zip(
        unique_scores,
        np.bincount(inverse, positive_counts),
        np.bincount(inverse, row_counts),
    ):
        low = high
        while pools and pools[-1][2] * size >= positives * pools[-1][3]:
            low, _, prev_positives, prev_size = pools.pop()
            positives, size = positives + prev_positives, size + prev_size
        pools.append((low, high, positives, size))
    points = [
        (score, positives / size)
        for low, high, positives, size in pools
        for score in sorted({low, high})
    ]
    return Calibration(*np.array(points or [(0.0, 0.0)]).T)
