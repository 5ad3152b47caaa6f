"""Cluster runtime helpers for shared scratch storage, shipping this package to workers, and task parallelism."""

from __future__ import annotations

import io
import math
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixelfold import storage
from pixelfold.batches import BATCH_ROWS, arrow_schema, to_batches, to_records

MAX_BROADCAST_BYTES = 512 * 2**20

# Settings for wide rows that are expensive to process. Small Arrow batches let the JVM read while Python computes,
# and a low file open cost lets a small table use more cores.
WIDE_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}
# Files and images are processed one at a time, so larger batches only increase worker memory usage.
FILE_SETTINGS = WIDE_ROW_SETTINGS | {
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH_ROWS)
}

_lock = threading.Lock()
_shipped_app_ids: set[str] = set()
_active_overrides: dict[tuple[int, str], tuple[str | None, list[str]]] = {}
_broadcasts: dict[tuple[str, int], Broadcast] = {}


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session falls back to a temporary folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pixelfold-"))
        folder = sc.getCheckpointDir()
    return folder


def new_temp_location(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return storage.join(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def temporary_folder(spark: SparkSession, purpose: str) -> storage.TemporaryFolder:
    """Return a context manager for a temporary folder inside the shared folder."""
    return storage.TemporaryFolder(spark, shared_folder(spark), purpose)


@contextmanager
def _scoped_setting(
    spark: SparkSession, key: str, value: str, override: bool
) -> Iterator[None]:
    """Set a config temporarily. Concurrent scopes (e.g. streaming threads) may exit in any order; the last restores it."""
    with _lock:
        current = spark.conf.get(key, None)
        original, active_values = _active_overrides.setdefault(
            (id(spark), key), (current, [])
        )
        value = value if override or current is None else current
        spark.conf.set(key, value)
        active_values.append(value)
    try:
        yield
    finally:
        with _lock:
            active_values.remove(value)
            if not active_values:
                del _active_overrides[id(spark), key]
            if active_values or original is not None:
                spark.conf.set(key, active_values[-1] if active_values else original)
            else:
                spark.conf.unset(key)


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str], override: bool = True
) -> Iterator[None]:
    """Apply session settings within a ``with`` block and restore the previous values on exit."""
    with ExitStack() as stack:
        for key, value in values.items():
            stack.enter_context(_scoped_setting(spark, key, value, override))
        yield


def default_settings(
    spark: SparkSession, values: Mapping[str, str] = WIDE_ROW_SETTINGS
) -> AbstractContextManager[None]:
    """Like :func:`settings`, but without overriding values the caller has already set."""
    return settings(spark, values, override=False)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so blocks are recomputed after executor loss."""
    with default_settings(rows.sparkSession):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the workers, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        # A package loaded from a zip was submitted with --py-files and is already on the workers.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as zip_file:
                for module in sorted(package_dir.rglob("*.py")):
                    zip_file.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            location = new_temp_location(spark, package_dir.name) + ".zip"
            storage.write_bytes(spark, location, buffer.getvalue())
            sc.addPyFile(storage.to_uri(spark, location))
        _shipped_app_ids.add(sc.applicationId)


def batch_udf(
    func: Callable, return_type: str, evaluate_once: bool = False
) -> Callable[..., Column]:
    """Create a UDF that runs on Arrow batches.

    Use ``evaluate_once`` for expensive functions. It marks the UDF nondeterministic so the optimiser cannot inline it
    into later expressions or defer it until after a join, which would shuffle its input instead of its output.
    """
    ship_package(SparkSession.active())
    udf = F.arrow_udf(func, return_type)
    return udf.asNondeterministic() if evaluate_once else udf


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` after shipping this package to the workers."""
    ship_package(rows.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused, so each allocator would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_records(
    rows: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], ddl: str
) -> DataFrame:
    """Apply a generator function to each partition's records as dictionaries, for per-file processing.

    Rows are transferred in Arrow batches of bounded size, regardless of how many records are yielded per input.
    """
    schema = arrow_schema(ddl)

    def transform_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_batches(func(to_records(batches)), schema)

    return map_batches(rows, transform_records, ddl)


def check_broadcast_size(nbytes: int, description: str) -> None:
    if nbytes > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{description} takes {nbytes:,} bytes; at most {MAX_BROADCAST_BYTES:,} can go to every worker"
        )


def broadcast(model: Any) -> Broadcast:
    """Broadcast a model after checking its ``nbytes``. Each worker loads it once and reuses it across tasks.

    Do not mutate the model afterwards: repeated calls, such as one per micro-batch, return the cached broadcast.
    """
    sc = SparkSession.active().sparkContext
    key = sc.applicationId, id(model)
    if key not in _broadcasts:
        check_broadcast_size(model.nbytes, type(model).__name__)
        _broadcasts[key] = sc.broadcast(model)
        weakref.finalize(model, _broadcasts.pop, key, None)
    return _broadcasts[key]


def partition_count(rows: DataFrame) -> int:
    """Return a scan's partition count. Intended for shuffle-free plans, as this would execute any shuffle."""
    return rows.rdd.getNumPartitions()


def spread(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has fewer partitions; otherwise return it unchanged."""
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(n_cores) if partition_count(scan_df) < n_cores else scan_df
    )


def coalesced_task_count(scan_df: DataFrame, partitions_per_task: int) -> int:
    """Return the task count after coalescing partitions, rounded up to full task waves to avoid idle cores."""
    n_partitions = max(partition_count(scan_df), 1)
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return min(
        n_partitions, n_cores * math.ceil(n_partitions / partitions_per_task / n_cores)
    )
