"""Standardisation: fit the mean and standard deviation of each dimension and use them to scale vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.batches import create_small_dataframe
from pixelfold.functions import paths, vectors
from pixelfold.operators.summaries import Report, summarize, summarize_groups

STATISTICS_SCHEMA = (
    "dim int, n bigint, mean double, std double, min_value double, max_value double"
)


@dataclass(frozen=True)
class Scaler:
    """Count, mean, sum of squared deviations, minimum and maximum of each dimension.

    Deviations are computed from per-batch means and merged following Chan, Golub and LeVeque (1983), which is
    numerically stable for large offsets. The minimum and maximum identify constant dimensions exactly.
    """

    count: int
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Scaler:
        mins = matrix.min(axis=0)
        maxs = matrix.max(axis=0)
        if not (np.isfinite(mins).all() and np.isfinite(maxs).all()):
            raise ValueError(
                "vectors must be finite; select them with usable_rows first"
            )
        mean = np.clip(matrix.mean(axis=0), mins, maxs)
        deviations = matrix - mean
        return cls(
            len(matrix), mean, np.einsum("ij,ij->j", deviations, deviations), mins, maxs
        )

    @classmethod
    def merge(cls, scalers: Sequence[Scaler]) -> Scaler:
        count = sum(scaler.count for scaler in scalers)
        mins = np.minimum.reduce([scaler.low for scaler in scalers])
        maxs = np.maximum.reduce([scaler.high for scaler in scalers])
        mean = np.clip(
            sum(scaler.count * scaler.mean for scaler in scalers) / count, mins, maxs
        )
        sum_squares = sum(
            scaler.squares + scaler.count * (scaler.mean - mean) ** 2
            for scaler in scalers
        )
        return cls(count, mean, sum_squares, mins, maxs)

    @property
    def width(self) -> int:
        return len(self.mean)

    @property
    def nbytes(self) -> int:
        return 4 * self.mean.nbytes

    @property
    def varying(self) -> np.ndarray:
        return self.high > self.low

    @property
    def std(self) -> np.ndarray:
        """Sample standard deviation; 0 for a single row."""
        return np.sqrt(self.squares / max(self.count - 1, 1))

    @property
    def gain(self) -> np.ndarray:
        """Scale factor for centred values: 1 / std, or 0 for a constant dimension."""
        return np.divide(1, self.std, out=np.zeros(self.width), where=self.varying)

    def standardize(self, matrix: np.ndarray) -> np.ndarray:
        scaled = matrix - self.mean
        scaled *= self.gain
        scaled[:, ~self.varying] = 0
        return scaled

    def statistics(self) -> dict:
        """Return per-dimension statistics as columns matching ``STATISTICS_SCHEMA``."""
        dispersion = {"std": self.std, "min_value": self.low, "max_value": self.high}
        return {
            "dim": np.arange(self.width),
            "n": self.count,
            "mean": self.mean,
        } | dispersion


def fit_scaler(df: DataFrame, vector_col: str = "features") -> Scaler | None:
    """Fit a scaler in a single pass. Return None if the input is empty."""
    return summarize(df, vector_col, Scaler.of, Scaler.merge)


def standardized(vector_col: Column | str, scaler: Scaler) -> Column:
    """Return ``(x - mean) / std`` as doubles. Dimensions that were constant during fitting always map to 0."""
    return vectors.apply_model(vector_col, scaler, Scaler.standardize)


def standardize(
    df: DataFrame, vector_col: str = "features", output_col: str = "features_scaled"
) -> DataFrame:
    """Fit a scaler on ``df`` and replace the vector column with a standardised ``output_col``."""
    scaler = fit_scaler(df, vector_col)
    scaled = (
        standardized(vector_col, scaler)
        if scaler
        else F.lit(None).cast("array<double>")
    )
    return df.withColumn(output_col, scaled).drop(vector_col)


def statistics_table(spark: SparkSession, scaler: Scaler | None) -> DataFrame:
    """Return one row of statistics per dimension, or an empty DataFrame if ``scaler`` is None."""
    return create_small_dataframe(
        spark, STATISTICS_SCHEMA, **(scaler.statistics() if scaler else {})
    )


def split_drift(df: DataFrame, width: int, vector_col: str = "features") -> DataFrame:
    """Return each dimension's mean and std per split, and the test mean's shift in training standard deviations."""
    split_df = df.withColumn("training", paths.is_training("path"))
    report = Report(STATISTICS_SCHEMA, Scaler.statistics)
    stats_df = summarize_groups(
        split_df, "training", vector_col, Scaler.of, Scaler.merge, report
    )
    all_dims_df = df.sparkSession.range(width, numPartitions=1).select(
        F.col("id").cast("int").alias("dim")
    )
    is_training = F.col("training")
    std = F.when(F.col("n") > 1, F.col("std"))
    return (
        stats_df.unionByName(all_dims_df, allowMissingColumns=True)
        .groupBy("dim")
        .agg(
            F.max(F.when(is_training, F.col("mean"))).alias("training_mean"),
            F.max(F.when(~is_training, F.col("mean"))).alias("test_mean"),
            F.max(F.when(is_training, std)).alias("training_std"),
            F.max(F.when(~is_training, std)).alias("test_std"),
        )
        .withColumn(
            "shift",
            F.try_divide(F.col("test_mean") - F.col("training_mean"), "training_std"),
        )
    )
