"""Logistic regression on a small number of features, used to convert scores into probabilities."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from scorebox.llm.arrays import sigmoid

_MAX_ITERATIONS = 200


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: Sequence[float],
    prior_std: float = 1.0,
) -> np.ndarray:
    """Return the MAP coefficients under a Gaussian prior with mean ``prior``, weighting rows by ``counts``.

    Uses Newton's method with damped steps. Returns the prior mean unless both classes are present in ``labels``.
    """
    weights = prior_mean = np.array(prior, float)
    for _ in range(_MAX_ITERATIONS if 0 < labels.sum() < len(labels) else 0):
        probs = sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (labels - probs))
            + (prior_mean - weights) / prior_std**2
        )
        hessian = (
            features.T * (counts * probs * (1 - probs)) @ features
            + np.eye(len(prior_mean)) / prior_std**2
        )
        step = np.linalg.solve(hessian, gradient)
        weights = weights + step / (1 + np.abs(step).max())
    return weights
