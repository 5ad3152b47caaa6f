"""Helpers for reading, writing and comparing small test tables, mostly with PyArrow and DuckDB."""

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pixelfold.batches import arrow_schema
from pixelfold.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)


def at(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def to_arrow(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = arrow_schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, table_name: str, rows: list[tuple]):
    return spark.createDataFrame(to_arrow(table_name, rows))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each table to Parquet using its schema from SCHEMAS and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(to_arrow(table_name, rows), folder / f"{table_name}.parquet")
    return str(folder)


def file_rows(files: dict[str, bytes], hours: float = 0) -> list[tuple]:
    return [(path, at(hours), len(content), content) for path, content in files.items()]


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df, key: str = "path") -> dict:
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def column(rows, name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return repr([_sort_key(item) for item in value])
    if isinstance(value, datetime):
        return repr(value.timestamp())
    return f"{value:.4g}" if isinstance(value, float) else repr(value)


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    left, right = (
        sorted((tuple(row.values()) for row in t.to_pylist()), key=_sort_key)
        for t in (actual, expected)
    )
    assert [pair for pair in zip(left, right) if not _values_match(*pair)][:3] == []


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
