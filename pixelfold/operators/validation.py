"""Validate vectors to exclude those that would fail a fit or corrupt its results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.functions import vectors


def filter_valid_rows(df: DataFrame, vector_col: str, width: int) -> DataFrame:
    """Return the rows whose vector has exactly ``width`` non-null, finite values."""
    return df.where(vectors.is_valid_vector(vector_col, width))


def with_validation_errors(df: DataFrame, vector_col: str, width: int) -> DataFrame:
    """Add ``n_values``, ``reason`` and ``first_bad_dim``, and set invalid vectors to null.

    ``reason`` is null for valid rows.
    """
    is_valid = F.col("_usable")
    return (
        df.withColumn("_usable", vectors.is_valid_vector(vector_col, width))
        .withColumn(
            "_fault", F.when(~is_valid, vectors.get_validation_error(vector_col, width))
        )
        .select("*", F.array_size(vector_col).alias("n_values"), "_fault.*")
        .withColumn(vector_col, F.when(is_valid, F.col(vector_col)))
        .drop("_usable", "_fault")
    )


def filter_invalid_rows(df: DataFrame, vector_col: str, width: int) -> DataFrame:
    """Return the invalid rows, with the columns added by :func:`with_validation_errors` in place of the vector."""
    return with_validation_errors(
        df.where(~vectors.is_valid_vector(vector_col, width)), vector_col, width
    ).drop(vector_col)
