"""In-memory clustering within one process, for the centres of a summary or the rows of a size-bounded task."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

LLOYD_ITERATIONS = 20
# Maximum number of distance matrix entries held in memory at once.
TILE_CELLS = 2**21


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centre."""
    sq_dists = points @ (-2 * centres.T)
    sq_dists += np.einsum("ij,ij->i", centres, centres)
    sq_dists += np.einsum("ij,ij->i", points, points)[:, None]
    return np.maximum(sq_dists, 0, out=sq_dists)


def tile_slices(n_points: int, n_centres: int) -> list[slice]:
    """Split the points into slices whose distances to all centres fit in memory."""
    step = max(TILE_CELLS // n_centres, 1)
    return [slice(start, start + step) for start in range(0, n_points, step)]


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    tiles = tile_slices(len(points), len(centres))
    return np.concatenate(
        [squared_distances(points[tile], centres).argmin(axis=1) for tile in tiles]
    )


def group_sums(points: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(groups, values, n_groups) for values in points.T]
    )


def group_means(
    points: np.ndarray, weights: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Return the weighted mean of each non-empty group, ordered by group id."""
    totals = np.bincount(groups, weights)
    return (
        group_sums(points * weights[:, None], groups, len(totals))[totals > 0]
        / totals[totals > 0, None]
    )


def run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Refine the centres with Lloyd's algorithm."""
    for _ in range(LLOYD_ITERATIONS):
        centres, previous = (
            group_means(points, weights, nearest_centre(points, centres)),
            centres,
        )
        if np.array_equal(centres, previous):
            break
    return centres


def k_means(
    points: np.ndarray, weights: np.ndarray, n_centres: int, seed: int = 0
) -> np.ndarray:
    """Fit at most ``n_centres`` centres, initialized with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.RandomState(seed)
    sq_norms = np.square(points).sum(axis=1)

    def compute_sq_dists(indices: Sequence[int]) -> np.ndarray:
        return np.maximum(
            -2 * points[indices] @ points.T + sq_norms + sq_norms[indices, None], 0
        )

    centre_indices = [rng.choice(len(points), p=weights / weights.sum())]
    min_sq_dists = compute_sq_dists(centre_indices)[0]
    while (
        len(centre_indices) < n_centres and (potentials := min_sq_dists * weights).any()
    ):
        candidates = rng.choice(
            len(points), 2 + int(math.log(n_centres)), p=potentials / potentials.sum()
        )
        candidate_sq_dists = np.minimum(compute_sq_dists(candidates), min_sq_dists)
        best = np.argmin(candidate_sq_dists @ weights)
        centre_indices.append(candidates[best])
        min_sq_dists = candidate_sq_dists[best]
    return run_lloyd(points, weights, points[np.unique(centre_indices)])


def ward_cluster(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, max_weight: float = np.inf
) -> np.ndarray:
    """Return each point's cluster label from agglomerative clustering with Ward linkage (Ward, 1963).

    More than ``n_clusters`` remain if every further merge would exceed ``max_weight``.
    """
    means = points.copy()
    weights = weights.astype(np.float64)
    labels = np.arange(len(points))
    nearest = np.zeros(len(points), int)
    costs = np.full(len(points), np.inf)
    stale = labels.copy()
    for _ in range(len(points) - n_clusters):
        for cluster in stale:
            offsets = means - means[cluster]
            merged_weights = weights + weights[cluster]
            merge_costs = (
                np.einsum("ij,ij->i", offsets, offsets)
                * weights
                * weights[cluster]
                / merged_weights
            )
            merge_costs[(weights == 0) | (merged_weights > max_weight)] = merge_costs[
                cluster
            ] = np.inf
            nearest[cluster], costs[cluster] = merge_costs.argmin(), merge_costs.min()
        target = costs.argmin()
        if np.isinf(costs[target]):
            break
        pair = [target, source := nearest[target]]
        means[target], weights[target] = (
            np.average(means[pair], axis=0, weights=weights[pair]),
            weights[pair].sum(),
        )
        labels[labels == source], weights[source], costs[source] = target, 0, np.inf
        stale = np.flatnonzero(np.isin(nearest, pair) & (weights > 0))
    return np.unique(labels, return_inverse=True)[1]
