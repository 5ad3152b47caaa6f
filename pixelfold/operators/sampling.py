"""Deterministic fixed-size sampling, used to initialise model fitting."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.batches import to_matrix

# Oversampling margin of the pre-filter, in standard deviations. The probability of too few rows is below 10^-15.
SAFETY_MARGIN = 8


def sample_rows(
    df: DataFrame, key_col: str, sample_size: int, n_rows: int
) -> DataFrame:
    """Return a uniform sample of ``sample_size`` of the ``n_rows`` input rows, or all rows if there are fewer.

    Selects the rows whose unique keys have the smallest hashes, so the result is independent of row order and
    partitioning. A hash pre-filter drops rows during the scan, so little more than the sample itself is sorted.
    """
    fraction = (math.sqrt(sample_size) + SAFETY_MARGIN) ** 2 / max(n_rows, 1)
    key_hash = F.xxhash64(key_col)
    return (
        df.where(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key_col)
        .limit(sample_size)
    )


def sample_vectors(
    df: DataFrame, key_col: str, vector_col: str, sample_size: int, n_rows: int
) -> np.ndarray:
    """Collect the vectors selected by :func:`sample_rows` into a matrix, in deterministic order."""
    return to_matrix(
        sample_rows(
            df.select(key_col, vector_col), key_col, sample_size, n_rows
        ).toArrow()[vector_col]
    )
