"""Sparse rule ensembles (RuleFit; Friedman and Popescu, 2008), fitted on a bounded sample.

Every path in a few shallow boosted trees is a candidate rule. Lasso selects a small subset of the
rules, which compiles to a single column expression.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from wanderlake.llm.lasso import SparseFeature, fit_lasso, probability

_LEARNING_RATE = 0.2
_MIN_SAMPLES_LEAF = 3

Sample = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, statistics: Sample | Column) -> np.ndarray | Column:
    """Return a mask of the rows in a sample or struct column that meet all of a rule's conditions."""
    predicates = (
        statistics[name] > threshold if above else statistics[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are `intercept` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def compile(self, statistics: Column) -> Column:
        """Build a column expression for the probability of label 1 from a struct of statistics."""
        terms = (
            when(evaluate_rule(r, statistics), w).otherwise(0.0)
            for r, w in self.weights.items()
        )
        return probability(sum(terms, lit(self.intercept)))

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        )
        return "\n".join([f"{self.intercept:+.2f} always", *lines])


def fit_rules(
    sample: Sample,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    penalty: float,
    seed: int,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels. `penalty` is scaled by the square root of the sample size."""
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_mask = {}
    for rule in sorted(
        _generate_tree_rules(sample, labels, n_trees, depth, seed), key=len
    ):
        rules_by_mask.setdefault(
            np.packbits(evaluate_rule(rule, sample)).tobytes(), rule
        )
    # Put low-support rules first so that coordinate descent fits exceptions, not the majority.
    rules = sorted(
        rules_by_mask.values(), key=lambda rule: evaluate_rule(rule, sample).sum()
    )
    features = [
        SparseFeature(np.flatnonzero(evaluate_rule(rule, sample))) for rule in rules
    ]
    model = fit_lasso(features, labels, penalty * len(labels) ** 0.5)
    return RuleEnsemble(
        model.intercept, {r: float(w) for r, w in zip(rules, model.weights) if w}
    )


def _generate_tree_rules(
    sample: Sample, labels: np.ndarray, n_trees: int, depth: int, seed: int
) -> Iterator[Rule]:
    """Fit boosted trees to successive residuals and yield the path to each non-root node."""
    rng = np.random.default_rng(seed)
    sorted_indices = {
        name: np.argsort(values, kind="stable") for name, values in sample.items()
    }
    residuals = labels - labels.sum() / max(len(labels), 1)

    def grow_tree(path: Rule, rows_by_feature: Sample) -> Iterator[Rule]:
        splits = [
            (*_find_best_split(sample[name][rows], residuals[rows]), name)
            for name, rows in (rows_by_feature.items() if len(path) < depth else ())
        ]
        gain, threshold, name = max(splits, default=(0, 0, ""))
        if gain <= 1e-9:
            rows = next(iter(rows_by_feature.values()))
            residuals[rows] -= (
                _LEARNING_RATE * residuals[rows].sum() / max(len(rows), 1)
            )
            return
        for above in (False, True):
            branch = (*path, Condition(name, above, threshold))
            mask = evaluate_rule(branch[-1:], sample)
            yield branch
            yield from grow_tree(
                branch, {key: rows[mask[rows]] for key, rows in rows_by_feature.items()}
            )

    for _ in range(n_trees):
        feature_subset = rng.permutation(list(sample))[: -(-len(sample) // 2)].tolist()
        yield from grow_tree(
            (), {name: sorted_indices[name] for name in feature_subset}
        )


def _find_best_split(
    sorted_values: np.ndarray, residuals: np.ndarray
) -> tuple[float, float]:
    """Return the largest reduction in squared error and the midpoint threshold that achieves it."""
    n_rows = len(sorted_values)
    n_left = np.flatnonzero(np.diff(sorted_values)) + 1
    n_left = n_left[
        (n_left >= _MIN_SAMPLES_LEAF) & (n_rows - n_left >= _MIN_SAMPLES_LEAF)
    ]
    if not len(n_left):
        return 0.0, 0.0
    left_sums = np.cumsum(residuals - residuals.mean())[n_left - 1]
    gains = left_sums**2 * n_rows / (n_left * (n_rows - n_left))
    split_idx = n_left[gains.argmax()]
    return (
        float(gains.max()),
        float(sorted_values[split_idx - 1] + sorted_values[split_idx]) / 2,
    )
