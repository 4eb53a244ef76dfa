"""Linear support vector machine for a bounded sample of sparse rows, with Platt scaling to calibrate its margins."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SparseRow = tuple[np.ndarray, np.ndarray]


def fit_hinge_loss(
    rows: Sequence[SparseRow],
    labels: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.05,
    passes: int = 30,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize ``(|w|^2 + b^2) / 2 + cost * sum(max(0, 1 - label * (w @ x + b)))``.

    Rows are ``(feature indices, values)`` pairs and labels are -1 or +1. Each step solves the dual problem exactly for
    one row; see Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM", ICML 2008.
    """
    weights, bias = np.zeros(n_features), 0.0
    duals = [0.0] * len(rows)
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(passes):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            (indices, values), label = rows[i], float(labels[i])
            gradient = label * (float(weights.take(indices) @ values) + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost) - duals[i]
            if step:
                max_violation = max(max_violation, abs(gradient))
                duals[i] += step
                weights[indices] += step * label * values
                bias += step * label
        if max_violation < tolerance:
            break
    return weights, bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log-odds, using Platt's smoothed targets (1999)."""
    n_positive = np.count_nonzero(is_positive)
    targets = np.where(
        is_positive,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(margins) - n_positive + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    ridge, coefs = 1e-3, np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(design @ coefs)
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + ridge * np.eye(2)
        coefs -= np.clip(
            np.linalg.solve(
                hessian, design.T @ (probabilities - targets) + ridge * coefs
            ),
            -1,
            1,
        )
    return float(coefs[0]), float(coefs[1])
