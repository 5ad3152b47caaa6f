"""Approximate dimensionality reduction, for data with too many dimensions or rows to justify exact PCA."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame

from pixelfold.functions import vectors
from pixelfold.operators.pca import (
    N_COMPONENTS,
    NEGLIGIBLE_VARIANCE,
    Reducer,
    check_fit,
    leading_eigenvectors,
    normalize_signs,
)
from pixelfold.operators.sampling import sample_vectors
from pixelfold.operators.scaling import fit_scaler
from pixelfold.operators.summaries import sum_over_rows

SEED = 0
SAMPLE_SIZE = 5000
PROJECTED_WIDTH = 256
# Iterative fit settings: directions per requested component in each block, and blocks accumulated before a restart.
OVERSAMPLING = 4
BLOCKS_BEFORE_RESTART = 6


def _covariance_product(directions: Reducer, matrix: np.ndarray) -> tuple[np.ndarray]:
    standardized = directions.scaler.standardize(matrix)
    return ((standardized @ directions.components.T).T @ standardized,)


def _orthonormalize_against(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return orthonormal rows that extend the orthonormal ``basis`` to also span ``candidates``."""
    return np.linalg.qr(np.vstack([basis, candidates]).T)[0].T[len(basis) :]


def fit_iteratively(
    df: DataFrame,
    vector: str = "features",
    n_components: int = N_COMPONENTS,
    tolerance: float = 0.02,
    max_passes: int = 100,
) -> tuple[Reducer, int]:
    """Fit PCA without materializing the covariance matrix C; return the model and the number of passes over the data.

    Uses block Krylov iteration (Musco and Musco, 2015): each pass multiplies C by one block of directions, so memory
    is linear rather than quadratic in the vector width. It converges when every component v has a residual
    ``|Cv - eigenvalue * v|`` of at most ``tolerance`` times its eigenvalue.
    """
    scaler = fit_scaler(df, vector)
    check_fit(scaler, n_components)
    block_size = min(OVERSAMPLING * n_components, scaler.width)
    basis = products = np.empty((0, scaler.width))
    candidates = np.random.RandomState(SEED).standard_normal((block_size, scaler.width))
    for n_passes in range(2, max_passes + 1):
        directions = _orthonormalize_against(candidates, basis)
        block_reducer = Reducer(scaler, np.zeros(len(directions)), directions)
        (product,) = sum_over_rows(df, vector, block_reducer, _covariance_product)
        basis = np.vstack([basis, directions])
        products = np.vstack([products, product / (scaler.count - 1)])

        eigenvalues, coefficients = leading_eigenvectors(basis @ products.T, block_size)
        ritz_vectors = coefficients @ basis
        ritz_products = coefficients @ products
        candidates = ritz_products - eigenvalues[:, None] * ritz_vectors
        converged = (
            np.linalg.norm(candidates, axis=1)
            <= tolerance * eigenvalues + NEGLIGIBLE_VARIANCE
        )
        if converged[:n_components].all():
            top_k = slice(n_components)
            return (
                Reducer(
                    scaler,
                    np.maximum(eigenvalues[top_k], 0),
                    normalize_signs(ritz_vectors[top_k]),
                ),
                n_passes,
            )
        if len(basis) >= BLOCKS_BEFORE_RESTART * block_size:
            basis, products = ritz_vectors, ritz_products
    raise RuntimeError(f"the components did not settle within {max_passes} passes")


def _squared_scores(reducer: Reducer, matrix: np.ndarray) -> tuple[np.ndarray]:
    return (np.square(reducer.project(matrix)).sum(axis=0),)


def fit_on_sample(
    df: DataFrame,
    key: str = "path",
    vector: str = "features",
    n_components: int = N_COMPONENTS,
    sample_size: int = SAMPLE_SIZE,
) -> tuple[Reducer, int]:
    """Fit PCA on a deterministic sample; return the model and the number of rows sampled.

    The scaler is fitted on all rows, and the model's eigenvalues are the variances of all rows along the components,
    so they reflect the variance the approximation actually explains.
    """
    scaler = fit_scaler(df, vector)
    check_fit(scaler, n_components)
    sample = scaler.standardize(
        sample_vectors(df, key, vector, sample_size, scaler.count)
    )
    sample -= sample.mean(axis=0)
    reducer = Reducer(scaler, *leading_eigenvectors(sample.T @ sample, n_components))
    (sum_squares,) = sum_over_rows(df, vector, reducer, _squared_scores)
    return replace(reducer, eigenvalues=sum_squares / (scaler.count - 1)), len(sample)


def randomly_projected(
    vector: Column | str, width: int, n_outputs: int = PROJECTED_WIDTH, seed: int = SEED
) -> Column:
    """Apply a seeded random sign projection, which approximately preserves distances (Achlioptas, 2003)."""
    signs = np.random.RandomState(seed).choice([-1.0, 1.0], (width, n_outputs))
    return vectors.apply_model(
        vector,
        signs / math.sqrt(n_outputs),
        lambda weights, matrix: matrix @ weights,
        "float",
    )
