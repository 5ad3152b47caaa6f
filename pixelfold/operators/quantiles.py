"""Single-pass distribution profiling for each dimension of a vector column."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from pixelfold.operators.summaries import Report, summarize_dimensions

# Maximum output of the network's final activation function.
SATURATION = 6.0
PERCENTILES = (50, 90, 99)
SKETCH_POINTS = 2048
DIMENSIONS_PER_CHUNK = 32


def _middle_ranks(count: int) -> np.ndarray:
    """Return the midpoint ranks of up to ``SKETCH_POINTS`` equal-frequency bins. Small inputs get one bin per value."""
    n_points = min(count, SKETCH_POINTS)
    return (np.arange(n_points) + 0.5) * (count / n_points)


@dataclass(frozen=True)
class QuantileSketch:
    """A mergeable quantile sketch with exact counts and a sorted row of equally weighted samples per dimension.

    Each merge level adds a rank error of at most ``count / (2 * SKETCH_POINTS)``. Ten levels, enough for over 10^12
    rows, keep the error within 0.25%.
    """

    count: int
    n_zero: np.ndarray
    n_saturated: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> QuantileSketch:
        sorted_values = np.array(matrix.T, order="C")
        sorted_values.sort(axis=1)
        points = sorted_values[:, _middle_ranks(len(matrix)).astype(int)]
        return cls(
            len(matrix),
            (sorted_values == 0).sum(axis=1),
            (sorted_values >= SATURATION).sum(axis=1),
            points,
        )

    @classmethod
    def merge(cls, parts: Sequence[QuantileSketch]) -> QuantileSketch:
        count = sum(part.count for part in parts)
        weights = np.concatenate(
            [
                np.full(part.points.shape[1], part.count / part.points.shape[1])
                for part in parts
            ]
        )
        ranks = _middle_ranks(count)

        def downsample(values: np.ndarray) -> np.ndarray:
            order = np.argsort(values, kind="stable")
            return values[order[np.searchsorted(np.cumsum(weights[order]), ranks)]]

        points = np.stack(
            [
                downsample(np.concatenate(rows))
                for rows in zip(*(part.points for part in parts))
            ]
        )
        return cls(
            count,
            sum(part.n_zero for part in parts),
            sum(part.n_saturated for part in parts),
            points,
        )

    def split(self) -> Iterator[tuple[int, QuantileSketch]]:
        for start in range(0, len(self.points), DIMENSIONS_PER_CHUNK):
            chunk = slice(start, start + DIMENSIONS_PER_CHUNK)
            yield start, QuantileSketch(
                self.count,
                self.n_zero[chunk],
                self.n_saturated[chunk],
                self.points[chunk],
            )

    def percentile(self, percent: int) -> np.ndarray:
        n_points = self.points.shape[1]
        return self.points[:, max(-(-percent * n_points // 100) - 1, 0)]


def profile_dimensions(
    df: DataFrame,
    vector_col: str = "features",
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return exact counts of zero and saturated values, and approximate percentiles, for each dimension.

    Percentiles are observed values and are never interpolated.
    """

    def build_columns(sketch: QuantileSketch) -> dict:
        counts = {
            "n": sketch.count,
            "n_zero": sketch.n_zero,
            "n_saturated": sketch.n_saturated,
        }
        percentile_values = {
            f"p{percent}": sketch.percentile(percent) for percent in percentiles
        }
        return {"dim": np.arange(len(sketch.points))} | counts | percentile_values

    schema = "dim int, n bigint, n_zero bigint, n_saturated bigint, " + ", ".join(
        f"p{p} double" for p in percentiles
    )
    return summarize_dimensions(
        df,
        vector_col,
        QuantileSketch.of,
        QuantileSketch.merge,
        QuantileSketch.split,
        Report(schema, build_columns),
    )
