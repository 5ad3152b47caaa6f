"""K-means over all rows, with a result that does not depend on their order or partitioning.

The table is first summarised by an oversampled set of centres, seeded by k-means|| (Bahmani et al., 2012). Several
candidate clusterings of that weighted summary are then compared by cost, and the best is refined on all rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.functions import vectors
from pixelfold.operators.centres import (
    group_means,
    group_sums,
    k_means,
    ward_cluster,
    nearest_centre,
    run_lloyd,
)
from pixelfold.operators.summaries import sum_over_rows, summarize

# In each seeding pass, a row's sampling weight is its squared distance to the nearest seed, raised to this power.
# The last pass favours small, outlying clusters.
SEEDING_POWERS = (0, 1, 1, 3)
SEEDS_PER_CLUSTER = 16
RANDOM_STARTS = 3


@dataclass(frozen=True)
class Clusters:
    """K-means model. Rows are assigned to the nearest of ``centres``; ``means`` are the resulting cluster means."""

    centres: np.ndarray
    means: np.ndarray

    @property
    def nbytes(self) -> int:
        return self.centres.nbytes + self.means.nbytes

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return each point's cluster and its distance to that cluster's mean."""
        assignments = nearest_centre(points, self.centres)
        return np.column_stack(
            [assignments, np.linalg.norm(points - self.means[assignments], axis=1)]
        )

    def regroup(self, points: np.ndarray) -> tuple:
        """Reassign points to the nearest mean. Return the number reassigned and each new cluster's count and sum."""
        assignments = nearest_centre(points, self.means)
        n_clusters = len(self.means)
        previous = (
            assignments
            if self.centres is self.means
            else nearest_centre(points, self.centres)
        )
        counts = np.bincount(assignments, minlength=n_clusters)
        return (
            np.count_nonzero(assignments != previous),
            counts,
            group_sums(points, assignments, n_clusters),
        )


def summarize_by_centres(
    df: DataFrame, vector_col: str, n_centres: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Compute about ``n_centres`` cluster means and their row counts in five passes. Return None for empty input."""
    seeds = np.empty((0, 0))
    for pass_no, power in enumerate(SEEDING_POWERS):
        new_seeds = _sample_seeds(
            df,
            vector_col,
            seeds,
            math.ceil(n_centres / len(SEEDING_POWERS)),
            power,
            pass_no,
        )
        if new_seeds is None:
            return None
        seeds = np.vstack([*seeds, *new_seeds])
    _, counts, sums = sum_over_rows(
        df, vector_col, Clusters(seeds, seeds), Clusters.regroup
    )
    return sums[counts > 0] / counts[counts > 0, None], counts[counts > 0]


def fit_clusters(
    df: DataFrame,
    n_clusters: int,
    vector_col: str = "pca_features",
    tolerance: float = 0.01,
    max_passes: int = 100,
) -> Clusters | None:
    """Fit up to ``n_clusters`` clusters, iterating until at most a ``tolerance`` fraction of rows would be reassigned."""
    summary = summarize_by_centres(df, vector_col, SEEDS_PER_CLUSTER * n_clusters)
    if summary is None:
        return None
    points, weights = summary
    ward_centres = run_lloyd(
        points,
        weights,
        group_means(points, weights, ward_cluster(points, weights, n_clusters)),
    )
    candidates = [
        ward_centres,
        *(k_means(points, weights, n_clusters, seed) for seed in range(RANDOM_STARTS)),
    ]
    centres = min(
        candidates,
        key=lambda candidate: weights @ _min_squared_distances(points, candidate),
    )
    clusters = Clusters(centres, centres)
    for pass_no in range(max_passes):
        n_reassigned, counts, sums = sum_over_rows(
            df, vector_col, clusters, Clusters.regroup
        )
        if pass_no and n_reassigned <= tolerance * counts.sum():
            return clusters
        means = np.divide(
            sums, counts[:, None], out=clusters.means.copy(), where=counts[:, None] > 0
        )
        for empty_cluster in np.flatnonzero(counts == 0):
            means[empty_cluster] = points[
                np.argmax(weights * _min_squared_distances(points, means))
            ]
        clusters = Clusters(clusters.means, means)
    raise RuntimeError(f"the clusters did not settle within {max_passes} passes")


def assign_clusters(
    df: DataFrame, clusters: Clusters | None, vector_col: str = "pca_features"
) -> DataFrame:
    """Add each row's ``cluster`` and its ``distance`` to that cluster's mean."""
    assignment = (
        vectors.apply_model(vector_col, clusters, Clusters.locate)
        if clusters
        else F.lit(None).cast("array<double>")
    )
    return df.withColumns(
        {"cluster": assignment[0].cast("int"), "distance": assignment[1]}
    )


def _min_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.square(points - centres[nearest_centre(points, centres)]).sum(axis=1)


def _sample_seeds(
    df: DataFrame,
    vector_col: str,
    seeds: np.ndarray,
    n_samples: int,
    power: int,
    pass_no: int,
) -> np.ndarray | None:
    """Draw a deterministic weighted sample of distinct vectors, without replacement.

    Each vector gets a hash-derived exponential key whose rate is its sampling weight. The smallest keys are selected.
    """
    broadcast_seeds = runtime.broadcast(seeds)

    def merge_samples(
        samples: Sequence[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, points = map(np.concatenate, zip(*samples))
        selected = np.unique(keys, return_index=True)[1][:n_samples]
        return keys[selected], points[selected]

    def sample_batch(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sq_dists = (
            _min_squared_distances(points, broadcast_seeds.value)
            if len(broadcast_seeds.value)
            else np.ones(len(points))
        )
        points = points[sq_dists > 0]
        sq_dists = sq_dists[sq_dists > 0]
        return merge_samples(
            [
                (
                    np.log(-np.log(_hash_to_uniform(points, pass_no)))
                    - power * np.log(sq_dists),
                    points,
                )
            ]
        )

    sample = summarize(df, vector_col, sample_batch, merge_samples)
    broadcast_seeds.unpersist()
    return sample and sample[1]


def _hash_to_uniform(points: np.ndarray, seed: int) -> np.ndarray:
    """Hash each vector to a uniform value in (0, 1) that depends only on the vector and the seed."""
    hashes = np.full(len(points), seed + 1, np.uint64)
    for bits in [*(points + 0.0).view(np.uint64).T, np.uint64(1), np.uint64(2)]:
        hashes = (hashes ^ bits) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return ((hashes >> np.uint64(12)) + 0.5) / 2**52
