"""Expressions over vectors stored as numeric arrays."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.batches import from_matrix, restore_nulls, to_matrix

ELEMENT_TYPES = {"float": np.float32, "double": np.float64}
# Models operate on float64 copies, so each batch is split into chunks of about this many values.
VALUES_PER_BATCH = 2**18


def is_valid_vector(vector_col: str, width: int) -> Column:
    """Check whether a vector has exactly ``width`` elements, all non-null and finite. Never null."""
    # arrays_overlap is null if an element is null. Unlike a lambda, it supports codegen and reads the values once.
    non_finite = "array(float('NaN'), float('Infinity'), float('-Infinity'))"
    return F.expr(
        f"(array_size(`{vector_col}`) = {width} AND NOT arrays_overlap(`{vector_col}`, {non_finite})) IS TRUE"
    )


def get_validation_error(vector_col: str, width: int) -> Column:
    """Return a vector's first validation error as a struct of ``reason`` and ``first_bad_dim``, or null if valid."""
    first_null = f"array_position(transform(`{vector_col}`, x -> x IS NULL), true) - 1"
    first_non_finite = f"array_position(transform(`{vector_col}`, x -> isnan(x) OR abs(x) = float('Infinity')), true) - 1"
    return F.expr(f"""CASE
        WHEN `{vector_col}` IS NULL THEN ('null_vector', NULL)
        WHEN array_size(`{vector_col}`) <> {width} THEN ('wrong_length', NULL)
        WHEN {first_null} >= 0 THEN ('null_element', {first_null})
        WHEN {first_non_finite} >= 0 THEN ('not_finite', {first_non_finite})
    END""").cast("struct<reason: string, first_bad_dim: int>")


def _sum_terms(vector: Column | str, term_func: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + term_func(x.cast("double"))
    )


def absolute_sum(vector: Column | str) -> Column:
    return _sum_terms(vector, F.abs)


def norm(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm in double precision."""
    return F.sqrt(_sum_terms(vector, lambda x: x * x))


def distance(left: Column | str, right: Column | str) -> Column:
    """Compute the Euclidean distance in double precision."""
    return norm(F.zip_with(left, right, lambda a, b: a.cast("double") - b))


def apply_model(
    vector: Column | str,
    model: Any,
    method: Callable[[Any, np.ndarray], np.ndarray],
    element_type: str = "double",
) -> Column:
    """Transform vectors in batches with ``method(model, matrix)``. Null vectors stay null."""
    broadcast_model = runtime.broadcast(model)
    dtype = ELEMENT_TYPES[element_type]

    def transform_vectors(vectors: pa.Array) -> pa.Array:
        if vectors.null_count == len(vectors):
            return pa.nulls(len(vectors), pa.list_(pa.from_numpy_dtype(dtype)))
        non_null = vectors.drop_null()
        chunk_size = VALUES_PER_BATCH // max(len(non_null[0]), 1) + 1
        chunks = (
            non_null.slice(start, chunk_size)
            for start in range(0, len(non_null), chunk_size)
        )
        results = [
            method(broadcast_model.value, to_matrix(chunk)).astype(dtype, copy=False)
            for chunk in chunks
        ]
        return restore_nulls(from_matrix(np.concatenate(results)), vectors)

    return runtime.batch_udf(transform_vectors, f"array<{element_type}>")(vector)
