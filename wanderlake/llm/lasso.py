"""Logistic regression with a lasso (L1) penalty, for a bounded sample of labelled rows."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp

# A small ridge (L2) penalty keeps the weights finite when a sample has only one class.
_RIDGE = 1e-2
_TOLERANCE = 1e-3
_MAX_SWEEPS = 200
_SWEEPS_PER_FULL_SWEEP = 10


class SparseFeature(NamedTuple):
    """The row indices and values (from 0 to 1) of a feature's nonzero entries."""

    rows: np.ndarray | slice
    values: np.ndarray | float = 1.0


class LassoFit(NamedTuple):
    intercept: float
    weights: np.ndarray
    probabilities: np.ndarray


def fit_lasso(
    features: Sequence[SparseFeature],
    labels: np.ndarray,
    penalty: float,
    train_mask: np.ndarray | bool = True,
) -> LassoFit:
    """Minimise the summed log loss plus `penalty` times the L1 norm of the weights.

    Trains on the rows in `train_mask` but predicts probabilities for all rows. Coordinate descent
    takes Newton steps clipped to [-1, 1], each of which lowers the loss. Most sweeps update only
    the active set of nonzero weights.
    """
    sample_weights = np.ones(len(labels)) * train_mask
    features = [SparseFeature(slice(None)), *features]
    weights = np.zeros(len(features))
    margins = np.zeros(len(labels))

    def update_coordinate(index: int) -> float:
        (rows, values), weight = features[index], weights[index]
        probabilities = _sigmoid(margins[rows])
        weighted_values = sample_weights[rows] * values
        gradient = weighted_values @ (probabilities - labels[rows]) + _RIDGE * weight
        hessian = (weighted_values * values) @ (
            probabilities * (1 - probabilities)
        ) + _RIDGE
        numerator = hessian * weight - gradient
        soft_thresholded = (
            np.sign(numerator)
            * max(abs(numerator) - (penalty if index else 0), 0)
            / hessian
        )
        step = min(max(soft_thresholded - weight, -1), 1)
        if step:
            weights[index] += step
            margins[rows] += step * values
        return abs(step)

    converged = False
    for sweep in range(_MAX_SWEEPS):
        is_full_sweep = converged or sweep % _SWEEPS_PER_FULL_SWEEP == 0
        indices = range(len(features)) if is_full_sweep else np.flatnonzero(weights)
        converged = max(map(update_coordinate, indices), default=0) < _TOLERANCE
        if converged and is_full_sweep:
            break
    return LassoFit(float(weights[0]), weights[1:], _sigmoid(margins))


def probability(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(margins, -50)))
