"""Schemas and Parquet I/O for the standard tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixelfold import runtime, storage

# Vector dimensions of the feature tables and the embeddings table.
FEATURE_WIDTH = 1280
EMBEDDING_WIDTH = 64

FILES_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
FEATURES_SCHEMA = "path string, label string, features array<float>"
REDUCED_SCHEMA = "path string, label string, pca_features array<float>"
UPLOADS_SCHEMA = "upload_id bigint, path string, modification_time timestamp, received_at timestamp, content binary"
LAYERS_SCHEMA = (
    "layer_name string, layer_no bigint, kind string, kernel int, in_channels int, out_channels int, "
    "activation string, weights array<float>, bias array<float>"
)
SCHEMAS = {
    "image_files": FILES_SCHEMA,
    "dataset_archives": FILES_SCHEMA,
    "image_uploads": UPLOADS_SCHEMA,
    "image_pixels": (
        "image_id bigint, image struct<origin: string, height: int, width: int, nchannels: int, mode: int, "
        "data: binary>"
    ),
    "network_layers": LAYERS_SCHEMA,
    "network_files": (
        "model_name string, content binary, layout string, channel_mean array<float>, channel_std array<float>"
    ),
    "image_features": FEATURES_SCHEMA,
    "reduced_features": REDUCED_SCHEMA,
    "export_lines": "export_path string, line_no bigint, line_text string",
    "bucket_listing": (
        "bucket_name string, listed_at timestamp, object_key string, size_bytes bigint, last_modified timestamp"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

FILES_PER_BATCH = 1000
LEGACY_PARQUET_SETTINGS = {"spark.sql.parquet.writeLegacyFormat": "true"}

Store = Callable[[DataFrame], DataFrame]


def read_parquet(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(storage.escape_glob(location))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, storage.join(data_dir, f"{name}.parquet"), SCHEMAS[name])


def read_features(spark: SparkSession, location: str) -> DataFrame:
    return read_parquet(spark, location, FEATURES_SCHEMA)


def stream_parquet(
    spark: SparkSession,
    location: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet file, or a folder of incoming files, as a stream. Files are processed regardless of age."""
    # A streaming source requires a plain path to be a folder. A single-alternative glob can also match a file.
    folder, slash, name = storage.escape_glob(location.rstrip("/")).rpartition("/")
    pattern = folder + slash + "{" + name.replace(",", "\\,") + "}"
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(pattern)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    return stream_parquet(
        spark, storage.join(data_dir, f"{name}.parquet"), SCHEMAS[name], files_per_batch
    )


def write_parquet(rows: DataFrame, location: str, legacy: bool = False) -> DataFrame:
    """Overwrite a Parquet table and read it back, which truncates the lineage.

    ``legacy`` enables the list layout required by older Hive and Impala readers. Spark only accepts this setting
    through the session config.
    """
    spark = rows.sparkSession
    with runtime.default_settings(spark), runtime.settings(
        spark, LEGACY_PARQUET_SETTINGS if legacy else {}
    ):
        rows.write.mode("overwrite").parquet(location)
    return read_parquet(spark, location, rows.schema)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once and persist the result to shared storage, where it survives executor loss."""
    return write_parquet(rows, runtime.new_temp_location(rows.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted when the ``with`` block exits."""
    table_ids = itertools.count()
    with runtime.temporary_folder(spark, purpose) as folder:
        yield lambda rows: write_parquet(
            rows, storage.join(folder, f"table-{next(table_ids)}")
        )


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation that reports its row count as ``n_rows`` once it has been written."""
    observation = Observation()
    return rows.observe(observation, F.count(F.lit(1)).alias("n_rows")), observation


def check_row_counts(expected: int, **tables: DataFrame) -> None:
    """Raise ``RuntimeError`` unless every named table has the expected row count."""
    for name, df in tables.items():
        if (actual := df.count()) != expected:
            raise RuntimeError(
                f"the {name} output has {actual:,} rows instead of {expected:,}"
            )
