"""A linear support vector machine for samples that fit in memory."""

from __future__ import annotations

import numpy as np

STEPS, PENALTY = 150, 1e-4


def fit(rows: np.ndarray, signs: np.ndarray, steps: int = STEPS, penalty: float = PENALTY) -> np.ndarray:
    """Weights, the last one the bias, that separate ``rows`` with sign +1 from those with -1.

    Minimises the squared hinge loss by accelerated gradient steps; both classes weigh the same.
    """
    # The column of ones for the bias is left implicit, so the sample is not copied.
    value = lambda weights: rows @ weights[:-1] + weights[-1]
    slope = lambda parts: np.append(rows.T @ parts, parts.sum())
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())).astype(rows.dtype)
    signs = signs.astype(rows.dtype)
    top = np.ones(rows.shape[1] + 1, rows.dtype)
    for _ in range(12):  # power iteration for the largest curvature
        top = slope(share * value(top / np.linalg.norm(top)))
    rate = 1 / (2.2 * np.linalg.norm(top) + penalty)
    weights = ahead = np.zeros(rows.shape[1] + 1, rows.dtype)
    for step in range(steps):
        slack = np.maximum(0, 1 - signs * value(ahead))
        moved = ahead - rate * (penalty * ahead - 2 * slope(share * signs * slack))
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights
