"""Conversions between Arrow batches, NumPy matrices and small DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 8 * 2**20
# Maximum rows a task holds as Python objects, which use several times more memory than their Arrow equivalent.
BATCH_ROWS = 512


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty list column to a float64 matrix with one row per vector."""
    lengths = pc.min_max(pc.list_value_length(vectors))
    values = pc.list_flatten(vectors)
    if vectors.null_count or values.null_count or lengths["min"] != lengths["max"]:
        raise ValueError(
            "vectors must be of one length and free of nulls; select them with usable_rows first"
        )
    return np.asarray(values, dtype=np.float64).reshape(len(vectors), -1)


def to_lists(values: pa.Array | np.ndarray, lengths: Iterable[int]) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths, dtype=np.int64)], pa.int32()), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def restore_nulls(results: pa.Array, inputs: pa.Array) -> pa.Array:
    """Align results computed for the non-null inputs with the full input array, reinserting the nulls."""
    if not inputs.null_count:
        return results
    valid_mask = np.asarray(inputs.is_valid())
    return results.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))


def to_arrow_table(columns: Mapping[str, Any], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from lists, vectors and matrices. Scalars are repeated per row, and NaN becomes null."""
    n_rows = max(
        (
            len(value)
            for value in columns.values()
            if isinstance(value, (list, np.ndarray))
        ),
        default=1,
    )

    def to_array(value: Any, data_type: pa.DataType) -> pa.Array:
        if isinstance(value, np.ndarray) and value.ndim == 2:
            return from_matrix(value).cast(data_type)
        return pa.array(
            value if isinstance(value, (list, np.ndarray)) else [value] * n_rows,
            data_type,
            from_pandas=True,
        )

    return pa.table(
        [to_array(columns[field.name], field.type) for field in schema], schema=schema
    )


def create_small_dataframe(spark: SparkSession, ddl: str, **columns: Any) -> DataFrame:
    """Create a DataFrame from small driver-side columns (see :func:`to_arrow_table`); empty if none are given."""
    schema = arrow_schema(ddl)
    return spark.createDataFrame(
        to_arrow_table(columns, schema) if columns else schema.empty_table()
    )


def collect_if_small(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table | None:
    """Collect to Arrow, or return None if either limit is exceeded. Fetches at most ``max_rows + 1`` rows.

    Suited to aggregates, since the input is evaluated once. For a potentially large table, counting first is cheaper.
    """
    head = df.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows and head.nbytes <= max_bytes else None


def to_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting at most ``BATCH_ROWS`` at a time regardless of input batch size."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield from batch.slice(start, BATCH_ROWS).to_pylist()


def to_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group dictionaries into record batches bounded by row count and total size of binary values."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum(len(value) for value in row.values() if isinstance(value, bytes))
        if n_bytes >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
