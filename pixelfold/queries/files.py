"""Queries that scan and profile stored files and ingest archives and uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold import runtime, storage
from pixelfold.functions import paths
from pixelfold.operators import dataset
from pixelfold.plans import staging, sync
from pixelfold.queries.inputs import (
    SCANNED_FILES_SQL,
    TEST_FOLDER,
    TRAINING_FOLDER,
    materialize_image_tree,
    new_outputs,
)
from pixelfold.sources.archives import DATASET_FOLDERS
from pixelfold.sources.tables import read_table
from pixelfold.sources.tree import count_files, read_files

FILE_SCAN_SQL = f"""
SELECT path, label, modification_time, length, sha256(content) AS sha256
FROM ({SCANNED_FILES_SQL}) WHERE starts_with(path, '{TRAINING_FOLDER}/')
"""


def file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list training image files, each with its parent folder as the label and a SHA-256 content hash."""
    files = read_files(spark, materialize_image_tree(spark, data_dir))
    return files.withColumn("sha256", F.sha2("content", 256)).drop("content")


SCAN_EXCLUSIONS_SQL = f"""
SELECT path, length,
       CASE WHEN contains('/' || path, '/_') OR contains('/' || path, '/.') THEN 'hidden'
            WHEN NOT ends_with(path, '.jpg') THEN 'extension' ELSE 'empty' END AS reason
FROM image_files ANTI JOIN ({SCANNED_FILES_SQL}) USING (path)
"""


def scan_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored files that the image scan silently skips, with the reason for each."""
    return dataset.skipped_files(read_table(spark, data_dir, "image_files"))


DATASET_PROFILE_SQL = f"""
SELECT split_part(path, '/', 1) AS dataset, split_part(path, '/', 2) AS split, count(*) AS n_images,
       count(DISTINCT label) AS n_labels, sum(length)::BIGINT AS total_bytes
FROM ({SCANNED_FILES_SQL}) WHERE path LIKE '%/%/%' GROUP BY ALL
"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images, classes and bytes per dataset folder and split, to size a run before starting it."""
    return dataset.profile_splits(read_table(spark, data_dir, "image_files"))


CLASS_SPLIT_COUNTS_SQL = f"""
SELECT label, count(*) FILTER (starts_with(path, '{TRAINING_FOLDER}/')) AS n_training,
       count(*) FILTER (starts_with(path, '{TEST_FOLDER}/')) AS n_test,
       n_training / nullif(sum(n_training) OVER (), 0) AS training_share
FROM ({SCANNED_FILES_SQL}) GROUP BY label HAVING n_training + n_test > 0
"""


def class_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training and test images per class, to detect classes missing from either split."""
    return dataset.class_split_counts(
        read_table(spark, data_dir, "image_files"), TRAINING_FOLDER, TEST_FOLDER
    )


STORED_FILE_COUNTS_SQL = f"""
SELECT dataset, count(path) AS n_files
FROM unnest({list(DATASET_FOLDERS)}) folders(dataset) LEFT JOIN image_files ON starts_with(path, dataset || '/')
GROUP BY dataset
"""


def stored_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all files stored under each dataset folder, regardless of name or size, to verify staging."""
    root = materialize_image_tree(spark, data_dir, folder="").root
    counts = count_files(
        spark, [storage.join(root, folder) for folder in DATASET_FOLDERS]
    )
    return counts.select(paths.get_segment("root", -1).alias("dataset"), "n_files")


def rebalance_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the training images evenly for inference and return the partition sizes."""
    files = dataset.scanned_files(
        read_table(spark, data_dir, "image_files"), TRAINING_FOLDER
    )
    return dataset.partition_sizes(
        dataset.rebalance(files), dataset.INFERENCE_PARTITIONS
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archive is readable and how many of its members staging would accept or reject."""
    return staging.audit_archives(read_table(spark, data_dir, "dataset_archives"))


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dataset folders from all archives into one tree and return a manifest of the files written."""
    archives = read_table(spark, data_dir, "dataset_archives")
    staged = staging.stage_archives(
        archives,
        runtime.new_temp_location(spark, "tree"),
        new_outputs(spark, "staging"),
    )
    return staged.manifest.select("path", "archive", "length", "sha256")


SYNC_UPLOADS_SQL = """
WITH source AS (
    SELECT DISTINCT ON (path) * FROM image_uploads WHERE content IS NOT NULL
    ORDER BY path, modification_time DESC, upload_id DESC
), decided AS (
    SELECT path,
           CASE WHEN s.content IS NULL THEN 'kept' WHEN t.content IS NULL THEN 'added'
                WHEN octet_length(s.content) <> t.length OR s.modification_time > t.modification_time THEN 'replaced'
                ELSE 'skipped' END AS action,
           if(action IN ('added', 'replaced'), s.modification_time, t.modification_time) AS stored_time,
           if(action IN ('added', 'replaced'), s.content, t.content) AS stored
    FROM source s FULL JOIN image_files t USING (path)
)
SELECT path, action, stored_time AS modification_time, octet_length(stored) AS length, sha256(stored) AS sha256
FROM decided
"""


def sync_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and changed uploads into a copy of the ``image_files`` table."""
    target = sync.file_table(spark, runtime.new_temp_location(spark, "files"))
    target.insert(read_table(spark, data_dir, "image_files"))
    quarantine_location = new_outputs(spark, "sync").quarantine("uploads")
    files = sync.sync_table(
        target, read_table(spark, data_dir, "image_uploads"), quarantine_location
    )
    return files.select("path", "action", "modification_time", "length", "sha256")
