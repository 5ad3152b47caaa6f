"""Principal component analysis (PCA) of standardised vectors.

The principal components of standardised data are the eigenvectors of its correlation matrix, so the scaler and the
components are fitted in a single pass. The aggregated moments are mergeable, so a saved fit can be updated
incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.functions import vectors
from pixelfold.operators.scaling import Scaler
from pixelfold.operators.summaries import summarize

N_COMPONENTS = 50
# Eigenvalues below this threshold are rounding noise, so they and their components are set to zero.
NEGLIGIBLE_VARIANCE = 1e-9
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Moments:
    """A scaler and the scatter matrix (sums of products of deviations for all pairs of dimensions).

    With fewer rows than dimensions, ``spread`` stores the deviations, which take less space and yield the same scatter
    matrix. Otherwise it stores the square scatter matrix itself.
    """

    scaler: Scaler
    spread: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        scaler = Scaler.of(matrix)
        return cls._from_pieces(scaler, matrix - scaler.mean, [])

    @classmethod
    def merge(cls, parts: Sequence[Moments]) -> Moments:
        scaler = Scaler.merge([part.scaler for part in parts])
        mean_shifts = [
            np.sqrt(part.scaler.count) * (part.scaler.mean - scaler.mean)
            for part in parts
        ]
        deviations = np.vstack(
            [*mean_shifts, *(part.spread for part in parts if not part._is_square)]
        )
        return cls._from_pieces(
            scaler, deviations, [part.spread for part in parts if part._is_square]
        )

    @classmethod
    def _from_pieces(
        cls, scaler: Scaler, deviations: np.ndarray, scatter_matrices: list[np.ndarray]
    ) -> Moments:
        if not scatter_matrices and len(deviations) < scaler.width:
            return cls(scaler, deviations)
        scatter = deviations.T @ deviations
        for matrix in scatter_matrices:
            scatter += matrix
        return cls(scaler, scatter)

    def __reduce__(self) -> tuple:
        """Serialise only the lower triangle of the symmetric scatter matrix, to send less data between tasks."""
        if not self._is_square:
            return Moments, (self.scaler, self.spread)
        return Moments._from_triangle, (
            self.scaler,
            self.spread[np.tri(self.scaler.width, dtype=bool)],
        )

    @classmethod
    def _from_triangle(cls, scaler: Scaler, values: np.ndarray) -> Moments:
        lower_mask = np.tri(scaler.width, dtype=bool)
        scatter = np.empty(lower_mask.shape)
        scatter[lower_mask] = scatter.T[lower_mask] = values
        return cls(scaler, scatter)

    @property
    def nbytes(self) -> int:
        return self.scaler.nbytes + self.spread.nbytes

    @property
    def _is_square(self) -> bool:
        return len(self.spread) == self.scaler.width

    @property
    def _unit_gain(self) -> np.ndarray:
        return self.scaler.gain / np.sqrt(max(self.scaler.count - 1, 1))

    def products(self) -> np.ndarray:
        return self.spread if self._is_square else self.spread.T @ self.spread

    def correlation(self) -> np.ndarray:
        """Return the sample covariance of the standardised rows, with zeros for constant dimensions."""
        return self.products() * np.outer(self._unit_gain, self._unit_gain)

    def eigenvalues(self) -> np.ndarray:
        """Return all eigenvalues of the correlation matrix in descending order."""
        if self._is_square:
            matrix = self.correlation()
        else:
            scaled = self.spread * self._unit_gain
            matrix = scaled @ scaled.T
        return np.pad(
            _zero_negligible_eigenvalues(np.linalg.eigvalsh(matrix)[::-1]),
            (0, self.scaler.width - len(matrix)),
        )


@dataclass(frozen=True)
class Reducer:
    """A fitted PCA model: the scaler, the unit-norm components (one per row) and the variance each explains."""

    scaler: Scaler
    eigenvalues: np.ndarray
    components: np.ndarray

    @classmethod
    def from_moments(
        cls, moments: Moments, n_components: int = N_COMPONENTS
    ) -> Reducer:
        check_fit(moments.scaler, n_components)
        eigenvalues, components = leading_eigenvectors(
            moments.correlation(), n_components
        )
        eigenvalues = _zero_negligible_eigenvalues(eigenvalues)
        return cls(
            moments.scaler,
            eigenvalues,
            np.where(np.outer(eigenvalues, moments.scaler.varying), components, 0),
        )

    @property
    def n_components(self) -> int:
        return len(self.components)

    @property
    def nbytes(self) -> int:
        return self.scaler.nbytes + self.components.nbytes

    @property
    def variance_ratios(self) -> np.ndarray:
        """Explained variance ratio of each component, or NaN if every dimension is constant."""
        return self.eigenvalues / (self.scaler.varying.sum() or np.nan)

    @property
    def cumulative_ratios(self) -> np.ndarray:
        return np.minimum(np.cumsum(self.variance_ratios), 1)

    @property
    def explained_variance_pct(self) -> float | None:
        return (
            float(100 * self.cumulative_ratios[-1])
            if self.scaler.varying.any()
            else None
        )

    def project(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.scaler.mean) @ (self.components * self.scaler.gain).T

    def squared_lengths(self, matrix: np.ndarray) -> np.ndarray:
        """Return the squared norms of each row's reconstruction residual and standardised vector."""
        standardized = self.scaler.standardize(matrix)
        residuals = standardized - standardized @ self.components.T @ self.components
        return np.column_stack(
            [
                np.einsum("ij,ij->i", values, values)
                for values in (residuals, standardized)
            ]
        )


def _zero_negligible_eigenvalues(eigenvalues: np.ndarray) -> np.ndarray:
    return np.where(eigenvalues < NEGLIGIBLE_VARIANCE, 0, eigenvalues)


def check_component_count(n_components: int, width: int) -> None:
    if not 1 <= n_components <= width:
        raise ValueError(
            f"cannot keep {n_components} components of vectors with {width} values"
        )


def check_fit(scaler: Scaler | None, n_components: int = 1) -> None:
    """Raise ``ValueError`` unless there are at least two rows and ``n_components`` is valid for the vector width."""
    if scaler is None or scaler.count < 2:
        raise ValueError("fitting components needs at least two usable rows")
    check_component_count(n_components, scaler.width)


def normalize_signs(components: np.ndarray) -> np.ndarray:
    """Flip signs so that each row's largest-magnitude loading (the first, if tied) is positive.

    Eigensolvers return arbitrary signs, so this makes the components deterministic.
    """
    magnitudes = np.abs(components)
    max_idx = np.argmax(
        magnitudes >= magnitudes.max(axis=1, keepdims=True) * (1 - TIE_TOLERANCE),
        axis=1,
    )
    return components * np.where(
        np.take_along_axis(components, max_idx[:, None], axis=1) < 0, -1, 1
    )


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues of a symmetric matrix in descending order, and their eigenvectors.

    The eigenvectors are unit-norm rows with normalised signs.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return eigenvalues[::-1][:k], normalize_signs(eigenvectors.T[::-1][:k])


def aggregate_moments(
    df: DataFrame, vector_col: str = "features", earlier: Moments | None = None
) -> Moments | None:
    """Compute the moments of ``df`` and merge them with ``earlier``, if given. Return None if neither has data."""
    moments = summarize(df, vector_col, Moments.of, Moments.merge)
    return (
        Moments.merge([earlier, moments]) if earlier and moments else earlier or moments
    )


def fit_moments(df: DataFrame, vector_col: str = "features") -> Moments:
    """Compute the moments of ``df``, which must have at least two rows."""
    moments = aggregate_moments(df, vector_col)
    check_fit(moments and moments.scaler)
    return moments


def fit_reducer(
    df: DataFrame, vector_col: str = "features", n_components: int = N_COMPONENTS
) -> Reducer:
    """Fit the scaler and the leading principal components in a single pass. All vectors must be valid."""
    return Reducer.from_moments(fit_moments(df, vector_col), n_components)


def scores(vector_col: Column | str, reducer: Reducer) -> Column:
    """Return a column of principal component scores, computed in double precision and stored as floats."""
    return vectors.apply_model(vector_col, reducer, Reducer.project, "float")


def project(df: DataFrame, reducer: Reducer, vector_col: str = "features") -> DataFrame:
    """Replace the vector column with its principal component scores, ``pca_features``."""
    return df.withColumn("pca_features", scores(vector_col, reducer)).drop(vector_col)


def reconstruction_error(
    df: DataFrame, reducer: Reducer, vector_col: str = "features"
) -> DataFrame:
    """Replace the vector column with its reconstruction error.

    ``squared_error`` is the residual's squared norm. ``lost_share`` divides it by that of the standardised vector.
    """
    sq_norms = vectors.apply_model(vector_col, reducer, Reducer.squared_lengths)
    errors = {
        "squared_error": sq_norms[0],
        "lost_share": F.try_divide(sq_norms[0], sq_norms[1]),
    }
    return df.withColumns(errors).drop(vector_col)
