"""Queries that read a table as a stream, process all available data, and return the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelfold import runtime
from pixelfold.functions import paths, vectors
from pixelfold.plans.reduction import fit_and_save
from pixelfold.queries.inputs import (
    FEATURE_VALUES_SQL,
    TRAINING_FOLDER,
    load_feature_network,
    new_outputs,
)
from pixelfold.sources.tables import FEATURE_WIDTH, read_table, stream_table
from pixelfold.streaming.ingest import ArchiveIngest, FeatureIngest
from pixelfold.streaming.monitoring import BucketStatus, UploadProgress
from pixelfold.streaming.reduction import Projection, RunningReducer, RunningScaler


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract incoming archives into a single file tree and return one row per stored file."""
    job = ArchiveIngest(
        spark,
        runtime.new_temp_location(spark, "stream"),
        runtime.new_temp_location(spark, "tree"),
    )
    return job.catch_up(stream_table(spark, data_dir, "dataset_archives")).select(
        "path", "archive", "length", "sha256"
    )


def stream_extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features from training images as they are uploaded, keeping the latest row per path."""
    job = FeatureIngest(
        spark,
        runtime.new_temp_location(spark, "stream"),
        load_feature_network(spark, data_dir),
        TRAINING_FOLDER,
    )
    features_df = job.catch_up(stream_table(spark, data_dir, "image_uploads"))
    return features_df.withColumn("feature_norm", vectors.norm("features"))


def stream_project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a reducer on the training split, then use it to project incoming feature rows."""
    outputs = new_outputs(spark, "stream")
    training_df = read_table(spark, data_dir, "image_features").where(
        paths.is_training("path")
    )
    fit_and_save(training_df, FEATURE_WIDTH, outputs.model("reducer"))
    job = Projection(spark, outputs.root, outputs.model("reducer"))
    return job.catch_up(stream_table(spark, data_dir, "image_features"))


RUNNING_STATISTICS_SQL = f"""
SELECT dim, count(*) AS n, avg(x) AS mean, coalesce(stddev_samp(x), 0) AS std, min(x) AS min_value, max(x) AS max_value
FROM ({FEATURE_VALUES_SQL}) GROUP BY dim
"""


def stream_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the running mean, standard deviation, minimum and maximum of each feature dimension."""
    job = RunningScaler(
        spark, runtime.new_temp_location(spark, "stream"), FEATURE_WIDTH
    )
    return job.catch_up(stream_table(spark, data_dir, "image_features"))


def stream_refit_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the scaler and PCA on all features received so far and return the latest model's eigenvalues."""
    job = RunningReducer(
        spark, runtime.new_temp_location(spark, "stream"), FEATURE_WIDTH
    )
    return job.catch_up(stream_table(spark, data_dir, "image_features"))


UPLOAD_PROGRESS_SQL = """
SELECT to_timestamp(floor(epoch(modification_time) / 3600) * 3600) AS window_start, split_part(path, '/', 1) AS dataset,
       count(*) AS n_uploads, count(*) FILTER (content IS NULL) AS n_failed,
       count(*) FILTER (epoch_us(received_at) - epoch_us(modification_time) > 3600e6) AS n_late,
       sum(coalesce(octet_length(content), 0))::BIGINT AS total_bytes
FROM (SELECT DISTINCT * FROM image_uploads) GROUP BY ALL
"""


def stream_upload_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor staging by counting uploads, failures, late arrivals and bytes per hourly window and dataset folder."""
    job = UploadProgress(spark, runtime.new_temp_location(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "image_uploads"))


BUCKET_STATUS_SQL = """
SELECT bucket_name, max(listed_at) AS listed_at, list(n ORDER BY listed_at)[-1] AS n_files,
       list(n ORDER BY listed_at)[-2] AS previous_files, count(*) AS n_listings
FROM (SELECT bucket_name, listed_at, count(DISTINCT object_key) AS n FROM bucket_listing GROUP BY ALL)
GROUP BY bucket_name
"""


def stream_bucket_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each bucket's latest file count from a stream of listings."""
    job = BucketStatus(spark, runtime.new_temp_location(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "bucket_listing"))
