"""Circle packing of weighted clusters within a bounding disc. A disc is represented as (x, y, radius)."""

from __future__ import annotations

import numpy as np

from pixelfold.operators.centres import group_means, k_means, nearest_centre
from pixelfold.operators.layout.embedding import tsne

MAX_PARTS_PER_PACKING = 48
PACKING_STEPS = 300
GOLDEN_ANGLE = np.pi * (3 - np.sqrt(5))


def pack_discs(
    centres: np.ndarray, weights: np.ndarray, outer: np.ndarray
) -> np.ndarray:
    """Pack one disc per centre into ``outer`` without overlaps. Nearby centres get nearby discs."""
    if len(centres) <= MAX_PARTS_PER_PACKING:
        radii = np.sqrt(weights / weights.sum())
        return fit_into(_packed(tsne(centres), radii), radii, outer)
    groups = nearest_centre(
        centres, k_means(centres, weights, MAX_PARTS_PER_PACKING // 2)
    )
    if not np.ptp(groups):
        groups = np.arange(len(centres)) % MAX_PARTS_PER_PACKING
    groups = np.unique(groups, return_inverse=True)[1]
    discs = np.empty((len(centres), 3))
    for group, disc in enumerate(
        pack_discs(
            group_means(centres, weights, groups), np.bincount(groups, weights), outer
        )
    ):
        discs[groups == group] = pack_discs(
            centres[groups == group], weights[groups == group], disc
        )
    return discs


def fit_into(positions: np.ndarray, radii: np.ndarray, outer: np.ndarray) -> np.ndarray:
    """Translate and uniformly scale the discs to fit tightly inside ``outer``."""
    centred = positions - (positions.min(axis=0) + positions.max(axis=0)) / 2
    scale = outer[2] / ((np.linalg.norm(centred, axis=1) + radii).max() or 1)
    return np.column_stack([outer[:2] + scale * centred, scale * radii])


def _packed(positions: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Run force-directed packing: discs are attracted to the origin, and overlapping discs repel each other."""
    angles = GOLDEN_ANGLE * np.arange(len(radii))
    positions = 2 * positions / (positions.std() or 1) + 1e-3 * np.column_stack(
        [np.cos(angles), np.sin(angles)]
    )
    min_distances = np.add.outer(radii, radii) * (1 - np.eye(len(radii)))

    def compute_distances() -> np.ndarray:
        return np.maximum(np.linalg.norm(positions[:, None] - positions, axis=2), 1e-12)

    for step in range(PACKING_STEPS):
        positions *= 1 - 0.03 * (1 - step / PACKING_STEPS)
        repulsion = np.maximum(min_distances / compute_distances() - 1, 0) / 3
        positions += (
            repulsion.sum(axis=1, keepdims=True) * positions - repulsion @ positions
        )
    return positions * max((min_distances / compute_distances()).max(), 1)
