"""K-means with explicit initial centroids, which MLlib's DataFrame API does not support."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from wanderlake.learning.vectors import (
    find_nearest,
    sum_over_batches,
    with_computed_columns,
)

_MAX_ITERATIONS = 30

# Stop when an iteration reduces the sum of squared distances by less than this fraction.
_TOLERANCE = 0.005

# Vectors within this distance of their centroid are treated as equal to it.
_EPSILON = 1e-9


def _update_centroids(
    vectors: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Assign each vector to its nearest centroid and return the cluster means, sizes and cost."""
    k, n_dims = centroids.shape

    def sum_by_cluster(points: np.ndarray) -> np.ndarray:
        nearest, distances = find_nearest(points, centroids, k)
        point_stats = np.column_stack(
            [points, np.ones(len(points)), np.square(distances[:, 0])]
        )
        return np.eye(k)[nearest[:, 0]].T @ point_stats

    totals = sum_over_batches(vectors, (k, n_dims + 2), sum_by_cluster)
    sizes = totals[:, [n_dims]]
    means = np.divide(totals[:, :n_dims], sizes, out=centroids.copy(), where=sizes > 0)
    return means, sizes[:, 0], totals[:, -1].sum()


def _assign_clusters(
    vectors: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    cluster_ids = np.argsort(np.argsort(means.mean(axis=1))).astype(np.int32) + 1

    def assign(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nearest = find_nearest(points, centroids, len(centroids))[0][:, 0]
        return cluster_ids[nearest], np.linalg.norm(points - means[nearest], axis=1)

    return with_computed_columns(vectors, "cluster int, distance double", assign)


def kmeans(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each `vector`'s `cluster`, and its `distance` to the mean of that cluster.

    The cost (sum of squared distances) never increases, so the result is no worse than any
    clustering whose means are `centroids`. Identical vectors share a cluster, and no cluster stays
    empty while another holds distinct vectors. Clusters are numbered from 1 by their mean value.
    """
    cost, n_iterations = np.inf, 0
    while True:
        previous_cost = cost
        n_iterations = n_iterations + 1
        means, sizes, cost = _update_centroids(vectors, centroids)
        if not sizes.all():
            outlier = (
                _assign_clusters(vectors, means, means)
                .orderBy(desc("distance"))
                .first()
            )
            if outlier and outlier["distance"] > _EPSILON:
                means[np.argmin(sizes)] = outlier["vector"]
            elif cost <= _EPSILON:
                break
        elif (
            n_iterations >= _MAX_ITERATIONS or cost >= (1 - _TOLERANCE) * previous_cost
        ):
            break
        centroids = means
    return _assign_clusters(vectors, centroids, means)
