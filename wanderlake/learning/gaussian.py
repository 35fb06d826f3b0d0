"""Impute missing scores from observed ones using a multivariate normal distribution.

This is equivalent to a linear regression of each missing score on a city's observed scores.
One model covers every missingness pattern and is fitted in a single pass.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from wanderlake.learning.vectors import sum_over_batches, with_computed_columns

# Default mean for a score with no observations.
_PRIOR_MEAN = 0.5

# Each covariance is shrunk towards 0 as if this many uncorrelated cities had also been observed.
_PRIOR_CITIES = 2.0

# Minimum eigenvalue as a fraction of the mean variance, to avoid amplifying noise.
_NOISE_FLOOR = 0.05


@dataclass(frozen=True)
class ScoreModel:
    """The mean and covariance of the scores."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, profiles_df: DataFrame, dim: int) -> Self:
        """Fit on the `vector` column, using pairwise-complete observations to handle nulls."""

        def compute_moments(scores: np.ndarray) -> np.ndarray:
            observed = (~np.isnan(scores)).astype(float)
            values = np.nan_to_num(scores)
            return np.stack(
                [observed.T @ observed, values.T @ observed, values.T @ values]
            )

        counts, sums, products = sum_over_batches(
            profiles_df, (3, dim, dim), compute_moments
        )
        means = np.divide(
            sums, counts, out=np.full_like(sums, _PRIOR_MEAN), where=counts > 0
        )
        pairwise_cov = (products - counts * means * means.T) / (counts + _PRIOR_CITIES)
        eigenvalues, eigenvectors = np.linalg.eigh(pairwise_cov)
        eigenvalues = np.maximum(eigenvalues, _NOISE_FLOOR * eigenvalues.mean() + 1e-9)
        return cls(means.diagonal(), eigenvectors * eigenvalues @ eigenvectors.T)

    def complete(self, profiles_df: DataFrame) -> DataFrame:
        """Add `estimates`: each score's mean given the observed scores, clipped to [0, 1]."""
        mean, covariance = self.mean, self.covariance
        chunk_size = max(1, 4_000_000 // covariance.size)

        def impute_chunk(scores: np.ndarray) -> np.ndarray:
            observed = ~np.isnan(scores)
            both_observed = observed[:, :, None] & observed[:, None, :]
            observed_cov = np.where(both_observed, covariance, np.eye(len(mean)))
            weights = np.linalg.solve(
                observed_cov, np.nan_to_num(scores - mean)[:, :, None]
            )
            return np.clip(mean + weights[:, :, 0] @ covariance, 0.0, 1.0)

        def impute_batch(scores: np.ndarray) -> tuple[np.ndarray]:
            chunks = np.split(scores, range(chunk_size, len(scores), chunk_size))
            return (np.concatenate([impute_chunk(chunk) for chunk in chunks]),)

        return with_computed_columns(
            profiles_df, "estimates array<double>", impute_batch
        )
