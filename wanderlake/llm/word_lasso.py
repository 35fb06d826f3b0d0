"""Sparse logistic regression with an L1 (lasso) penalty over millions of word features.

The model is fitted on an active set of words. A pass over the full vocabulary then finds the words
whose absolute gradient exceeds the penalty, and the largest violators are added to the set. Fitting
stops when there are none, which is the KKT optimality condition for the full vocabulary.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# A small L2 penalty keeps the weights finite when a sample has only one class.
_L2_PENALTY = 1e-2
# Convergence tolerance on each weight's pseudo-gradient, as a fraction of the L1 penalty.
_TOLERANCE = 0.05
_INITIAL_ACTIVE_WORDS = 100
_MAX_STEPS = 500
_LBFGS_HISTORY_SIZE = 10


class BagOfWords(NamedTuple):
    """Binary document-term matrix in coordinate (COO) format, stored as (row, word) index pairs."""

    rows: np.ndarray
    words: np.ndarray
    n_rows: int
    n_words: int


class WordLassoFit(NamedTuple):
    """Dense weights (intercept first), selected words and their weights, and row probabilities."""

    dense_weights: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    probabilities: np.ndarray


def fit_word_lasso(
    bags: BagOfWords,
    dense_features: Sequence[np.ndarray],
    labels: np.ndarray,
    penalty: float,
    train_mask: np.ndarray | bool = True,
) -> WordLassoFit:
    """Minimise the log loss on the `train_mask` rows plus `penalty` times the weights' L1 norm."""
    dense_matrix = np.stack([np.ones(bags.n_rows), *dense_features])
    sample_weights = np.ones(bags.n_rows) * train_mask
    n_dense = len(dense_matrix)
    tolerance = max(_TOLERANCE * penalty, 1e-6)
    active_words, weights, word_to_feature = (
        np.empty(0, int),
        np.zeros(n_dense),
        np.zeros(bags.n_words, int),
    )
    rows = features = np.empty(0, int)

    def evaluate(trial_weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        margins = trial_weights[:n_dense] @ dense_matrix + np.bincount(
            rows, trial_weights[features], bags.n_rows
        )
        inverse_odds = np.exp(-np.maximum(margins, -500))
        predictions = 1 / (1 + inverse_odds)
        loss = sample_weights @ (
            np.log1p(inverse_odds) + (1 - labels) * np.maximum(margins, -500)
        )
        gradient = (
            sum_by_feature(sample_weights * (predictions - labels), dense_matrix)
            + _L2_PENALTY * trial_weights
        )
        return (
            loss + _L2_PENALTY * trial_weights @ trial_weights / 2,
            gradient,
            predictions,
        )

    def sum_by_feature(row_values: np.ndarray, dense_values: np.ndarray) -> np.ndarray:
        word_sums = np.bincount(features, row_values[rows], len(weights))[n_dense:]
        return np.concatenate([dense_values @ row_values, word_sums])

    while True:
        probabilities = evaluate(weights)[2]
        hessian_diag = (
            sum_by_feature(
                sample_weights * probabilities * (1 - probabilities), dense_matrix**2
            )
            + 1
        )
        penalties = np.append(0, np.full(len(weights) - 1, penalty))
        weights = _minimise_owlqn(evaluate, weights, penalties, hessian_diag, tolerance)
        probabilities = evaluate(weights)[2]

        word_gradients = np.zeros(bags.n_words)
        np.add.at(
            word_gradients,
            bags.words,
            (sample_weights * (probabilities - labels))[bags.rows],
        )
        word_gradients[active_words] = 0
        violators = np.flatnonzero(np.abs(word_gradients) > penalty + tolerance)
        if not len(violators):
            nonzero = np.flatnonzero(weights[n_dense:])
            return WordLassoFit(
                weights[:n_dense],
                active_words[nonzero],
                weights[n_dense:][nonzero],
                probabilities,
            )
        ranked_violators = violators[np.argsort(-np.abs(word_gradients[violators]))]
        new_words = ranked_violators[
            : max(_INITIAL_ACTIVE_WORDS, 2 * len(active_words))
        ]
        word_to_feature[new_words] = len(weights) + np.arange(len(new_words))
        new_entries = np.flatnonzero((word_to_feature >= len(weights))[bags.words])
        rows = np.append(rows, bags.rows[new_entries])
        features = np.append(features, word_to_feature[bags.words[new_entries]])
        active_words, weights = np.append(active_words, new_words), np.append(
            weights, np.zeros(len(new_words))
        )


def _minimise_owlqn(
    evaluate: Callable,
    weights: np.ndarray,
    penalties: np.ndarray,
    hessian_diag: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise with orthant-wise limited-memory quasi-Newton (OWL-QN; Andrew and Gao, 2007)."""
    (loss, gradient, _), history = evaluate(weights), []
    for _ in range(_MAX_STEPS):
        soft_thresholded = np.sign(gradient) * np.maximum(
            np.abs(gradient) - penalties, 0
        )
        pseudo_gradient = np.where(
            weights == 0, soft_thresholded, gradient + penalties * np.sign(weights)
        )
        if np.abs(pseudo_gradient).max() <= tolerance:
            break
        direction, alphas = -pseudo_gradient, []
        for step, gradient_delta in reversed(history):
            alphas.append(step @ direction / (step @ gradient_delta))
            direction = direction - alphas[-1] * gradient_delta
        direction = direction / hessian_diag
        for step, gradient_delta in history[-1:]:
            direction *= (
                step
                @ gradient_delta
                / (gradient_delta @ (gradient_delta / hessian_diag))
            )
        for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - gradient_delta @ direction / (step @ gradient_delta)
            ) * step

        orthant = np.sign(np.where(weights == 0, -pseudo_gradient, weights))
        for n_backtracks in range(40):
            trial_weights = weights + direction / 2**n_backtracks
            trial_weights[(trial_weights * orthant <= 0) & (penalties > 0)] = 0
            trial_loss, trial_gradient, _ = evaluate(trial_weights)
            if trial_loss + penalties @ np.abs(
                trial_weights
            ) < loss + penalties @ np.abs(weights):
                break
        else:
            break
        step = trial_weights - weights
        history = [*history, (step, (trial_gradient - gradient) * (step != 0))][
            -_LBFGS_HISTORY_SIZE:
        ]
        weights = trial_weights
        loss = trial_loss
        gradient = trial_gradient
    return weights
