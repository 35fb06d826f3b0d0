"""Exact maximum inner product search with per-cluster candidate lists (Abuzaid et al., 2019).

If all anchors in a cluster are within angle r of its centroid, and candidate x is at angle t from
it, then the score of anchor a with x is at most |a| |x| cos(max(t - r, 0)). Candidates are sorted by
this upper bound once per cluster. Each anchor scans the list and stops early once the bound falls
below its current top-k threshold, since no later candidate can enter its result.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wanderlake.llm.vectors import select_exact_dtype

NO_SCORE = np.iinfo(np.int64).min

_CLUSTERING_STEPS = 6
_CANDIDATES_PER_STEP = 512
_ANCHORS_PER_SCAN = 256

# Safety margin added to angles and bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-5


class Points(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class ScoreBands(NamedTuple):
    """Inclusive score ranges, each defining a separate top-k query for an anchor."""

    anchors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def cluster_directions(vectors: np.ndarray, mean_cluster_size: int) -> np.ndarray:
    """Assign each vector to a cluster using spherical k-means with farthest-point seeding."""
    directions = _normalise_vectors(vectors).astype(np.float32)
    seeds = []
    max_similarity = np.where(directions.any(axis=1), -1, 1)
    for _ in range(0, len(directions), mean_cluster_size):
        seeds.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, directions @ directions[seeds[-1]])
    centroids = directions[seeds]
    for _ in range(_CLUSTERING_STEPS):
        clusters = (directions @ centroids.T).argmax(axis=1)
        np.add.at(centroids, clusters, directions)
        centroids = _normalise_vectors(centroids).astype(np.float32)
    return clusters


def search(
    anchors: Points,
    clusters: np.ndarray,
    bands: ScoreBands,
    candidates: Points,
    k: int,
    same_label: bool,
) -> Iterator[np.ndarray]:
    """Yield each band's top `k` as rows of band, score and candidate id; lower ids win ties.

    Candidates must match the anchor's label if `same_label` is true, and differ from it otherwise.
    """
    norms = _l2_norms(candidates.vectors)
    directions = _normalise_vectors(candidates.vectors)
    exact_dtype = select_exact_dtype(_l2_norms(anchors.vectors).max() * norms.max())
    candidates = candidates._replace(vectors=candidates.vectors.astype(exact_dtype))
    for cluster in np.unique(clusters):
        members = np.flatnonzero(clusters == cluster)
        anchor_directions = _normalise_vectors(anchors.vectors[members])
        (centroid,) = _normalise_vectors(anchor_directions.sum(axis=0, keepdims=True))
        radius = _angles(anchor_directions, centroid).max() + _TOLERANCE
        bounds = norms * (
            np.cos(np.maximum(_angles(directions, centroid) - radius, 0)) + _TOLERANCE
        )
        scan_order = np.flatnonzero(
            np.isin(candidates.labels, anchors.labels[members]) | (not same_label)
        )
        scan_order = scan_order[np.argsort(-bounds[scan_order])]

        for start in range(0, len(members), _ANCHORS_PER_SCAN):
            anchor_idx = members[start : start + _ANCHORS_PER_SCAN]
            band_idx = np.flatnonzero(np.isin(bands.anchors, anchor_idx))
            batch_bands = ScoreBands(
                anchor_idx.searchsorted(bands.anchors[band_idx]),
                *(b[band_idx] for b in bands[1:])
            )
            batch_anchors = Points(*(column[anchor_idx] for column in anchors))
            top_k = _scan_candidates(
                batch_anchors,
                batch_bands,
                candidates,
                scan_order,
                bounds,
                k,
                same_label,
            )
            yield np.stack([band_idx[top_k[0]], *top_k[1:]])


def scores_of(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the pairwise inner products of two matrices with a dtype from `select_exact_dtype`."""
    return (anchors @ candidates.T).astype(np.int64)


def _scan_candidates(
    anchors: Points,
    bands: ScoreBands,
    candidates: Points,
    scan_order: np.ndarray,
    bounds: np.ndarray,
    k: int,
    same_label: bool,
) -> np.ndarray:
    vectors = anchors.vectors.astype(candidates.vectors.dtype)
    norms = _l2_norms(vectors)[bands.anchors]
    top_k = np.empty((3, 0), np.int64)
    # Per-band thresholds for entering the top k: the minimum score and, on a tie, the maximum id.
    min_scores = bands.lows.copy()
    max_ids = np.full(len(norms), np.iinfo(np.int64).max)
    for start in range(0, len(scan_order), _CANDIDATES_PER_STEP):
        batch = scan_order[start : start + _CANDIDATES_PER_STEP]
        active_bands = np.flatnonzero(
            (norms * bounds[batch[0]] >= min_scores) & (min_scores <= bands.highs)
        )
        if not len(active_bands):
            break
        active_anchors, inverse_idx = np.unique(
            bands.anchors[active_bands], return_inverse=True
        )
        scores = scores_of(vectors[active_anchors], candidates.vectors[batch])
        scores[
            (anchors.labels[active_anchors, None] == candidates.labels[batch])
            != same_label
        ] = NO_SCORE
        scores = scores[inverse_idx]
        hit_idx = np.nonzero(
            (scores >= min_scores[active_bands, None])
            & (scores <= bands.highs[active_bands, None])
        )
        hits = np.stack(
            [
                active_bands[hit_idx[0]],
                scores[hit_idx],
                candidates.ids[batch[hit_idx[1]]],
            ]
        )
        is_eligible = (hits[1] > min_scores[hits[0]]) | (hits[2] <= max_ids[hits[0]])

        top_k = np.hstack([top_k, hits[:, is_eligible]])
        top_k = top_k[:, np.lexsort((top_k[2], -top_k[1], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - top_k[0].searchsorted(top_k[0])
        full_bands, kth_scores, kth_ids = top_k[:, ranks == k - 1]
        min_scores[full_bands], max_ids[full_bands], top_k = (
            kth_scores,
            kth_ids,
            top_k[:, ranks < k],
        )
    return top_k


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(_l2_norms(vectors), np.finfo(float).tiny)[:, None]


def _angles(directions: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centroid, -1, 1))
