"""2D embedding of a bounded number of points within a single task."""

from __future__ import annotations

import numpy as np

from pixelfold.operators.centres import squared_distances
from pixelfold.operators.pca import leading_eigenvectors

PERPLEXITY = 10.0
ITERATIONS = 200
EXAGGERATED_ITERATIONS = 40
EXAGGERATION = 12.0
KEPT_NEIGHBOURS = 10
SHARPENING_ITERATIONS = 200
# A neighbour counts as half retrieved when it has this share of a point's total similarity in the embedding.
HALF_RETRIEVED = 0.04


def embed(points: np.ndarray) -> np.ndarray:
    positions = tsne(points)
    return (
        _refine_embedding(points, positions)
        if len(points) > 2 * KEPT_NEIGHBOURS
        else positions
    )


def _affinities(sq_dists: np.ndarray, perplexity: float) -> np.ndarray:
    """Compute Gaussian affinities per row of squared distances, bisecting the bandwidth to match ``perplexity``."""
    scaled_dists = sq_dists - sq_dists.min(axis=1, keepdims=True)
    scaled_dists /= np.maximum(
        scaled_dists.mean(axis=1, keepdims=True), np.finfo(float).tiny
    )
    log_precision = np.zeros((len(scaled_dists), 1))
    step = 8.0
    while step > 1e-3:
        exponents = scaled_dists * np.exp(log_precision)
        weights = np.exp(-exponents)
        total = weights.sum(axis=1, keepdims=True)
        weights /= total
        entropy = np.log(total) + (weights * exponents).sum(axis=1, keepdims=True)
        log_precision += np.where(entropy > np.log(perplexity), step, -step)
        step /= 2
    return weights


def _nearest_affinities(
    sq_dists: np.ndarray, n_neighbours: int, perplexity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and affinities of each row's ``n_neighbours`` nearest neighbours."""
    neighbours = np.argpartition(sq_dists, n_neighbours - 1)[:, :n_neighbours]
    return neighbours, _affinities(
        np.take_along_axis(sq_dists, neighbours, axis=1), perplexity
    )


def _kernel(positions: np.ndarray) -> np.ndarray:
    """Compute the Student-t kernel ``1 / (1 + distance^2)`` for every pair of distinct points."""
    sq_norms = np.square(positions).sum(axis=1)
    ones = np.ones(len(positions), positions.dtype)
    kernel = np.column_stack([positions, sq_norms, ones]) @ np.vstack(
        [-2 * positions.T, ones, sq_norms + 1]
    )
    np.fill_diagonal(kernel, np.inf)
    return np.reciprocal(np.maximum(kernel, 1, out=kernel), out=kernel)


def _gradient(forces: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return forces.sum(axis=1, keepdims=True) * positions - forces @ positions


def _pairwise_squared_distances(points: np.ndarray) -> np.ndarray:
    sq_dists = squared_distances(points, points)
    np.fill_diagonal(sq_dists, np.inf)
    return sq_dists


def tsne(points: np.ndarray) -> np.ndarray:
    """Run t-SNE (van der Maaten and Hinton, 2008), with PCA initialisation for reproducibility."""
    n_points = len(points)
    if not np.ptp(points, axis=0).any():
        return np.zeros((n_points, 2))
    n_neighbours = min(int(3 * PERPLEXITY), n_points - 1)
    affinities = np.zeros((n_points, n_points), np.float32)
    np.put_along_axis(
        affinities,
        *_nearest_affinities(
            _pairwise_squared_distances(points), n_neighbours, n_neighbours / 3
        ),
        axis=1,
    )
    affinities = (affinities + affinities.T) / (2 * n_points)

    centred = np.pad(points - points.mean(axis=0), ((0, 0), (0, 1)))
    positions = centred @ leading_eigenvectors(centred.T @ centred, 2)[1].T
    positions = (positions * (1e-2 / positions[:, 0].std())).astype(np.float32)
    velocity = np.zeros_like(positions)
    for iteration in range(ITERATIONS):
        exaggeration, momentum = (
            (EXAGGERATION, 0.5) if iteration < EXAGGERATED_ITERATIONS else (1.0, 0.8)
        )
        kernel = _kernel(positions)
        forces = kernel * (-1 / (exaggeration * kernel.sum()))
        forces += affinities
        forces *= kernel
        velocity = momentum * velocity - n_points * _gradient(forces, positions)
        positions += velocity
    return positions.astype(np.float64)


def _refine_embedding(points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Adjust the positions to improve nearest-neighbour recall in the embedding.

    t-SNE tries to keep every neighbour fairly close. Here the reward per neighbour is bounded, so the optimiser drops
    neighbours it cannot preserve and fully retrieves the rest. Step sizes are adaptive per point and decay to zero.
    """
    neighbours = np.argpartition(
        _pairwise_squared_distances(points), KEPT_NEIGHBOURS - 1
    )[:, :KEPT_NEIGHBOURS]
    rows = np.arange(len(points))[:, None]
    positions = positions.astype(np.float32)
    first_moment = np.zeros_like(positions)
    second_moment = np.zeros_like(positions[:, :1])
    for iteration in range(SHARPENING_ITERATIONS):
        kernel = _kernel(positions)
        forces = np.square(kernel)
        totals = forces.sum(axis=1, keepdims=True)
        neighbour_probs = forces[rows, neighbours] / totals
        attraction = neighbour_probs / np.square(neighbour_probs + HALF_RETRIEVED)
        forces *= -attraction.sum(axis=1, keepdims=True) / totals
        forces[rows, neighbours] += attraction
        forces *= kernel
        gradient = _gradient(forces, positions) + _gradient(forces.T, positions)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * np.square(gradient).sum(
            axis=1, keepdims=True
        )
        positions -= (
            (1 - iteration / SHARPENING_ITERATIONS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-12)
        )
    return positions.astype(np.float64)
