"""Incrementally sync stored files and their features with new uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.functions import paths
from pixelfold.operators.dataset import with_label
from pixelfold.operators.grouping import top_per_group
from pixelfold.operators.inference import embed_files
from pixelfold.plans.outputs import Outputs
from pixelfold.sources.keyed_table import KeyedTable
from pixelfold.sources.networks import Network
from pixelfold.sources.tables import (
    FEATURES_SCHEMA,
    FILES_SCHEMA,
    materialize,
    scratch_tables,
    write_parquet,
)
from pixelfold.sources.tree import VERSION_FIELDS, FileTree, look_up_files, write_files

# Ordering columns for deduplication: the upload with the highest values is the current version of its path.
UPLOAD_ORDER = ["modification_time", "upload_id"]


def file_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(spark, location, FILES_SCHEMA, ["path"])


def feature_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(spark, location, FEATURES_SCHEMA, ["path"])


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest successful upload for each path, with a ``length`` column added."""
    successful = uploads.where(F.col("content").isNotNull()).select(
        "path", *UPLOAD_ORDER, "content"
    )
    with_length = successful.withColumn("length", F.length("content").cast("bigint"))
    return top_per_group(with_length, ["path"], [F.desc(name) for name in UPLOAD_ORDER])


def with_actions(source: DataFrame, target: DataFrame) -> DataFrame:
    """Add an ``action`` column: ``added`` if new, ``replaced`` if newer or a different size, otherwise ``skipped``."""
    stored = target.select(
        "path",
        F.col("length").alias("held_length"),
        F.col("modification_time").alias("held_time"),
    )
    is_changed = (F.col("length") != F.col("held_length")) | (
        F.col("modification_time") > F.col("held_time")
    )
    action = (
        F.when(F.col("held_length").isNull(), "added")
        .when(is_changed, "replaced")
        .otherwise("skipped")
    )
    return source.join(stored, "path", "left").select(
        *source.columns, action.alias("action")
    )


def _quarantine_failed_uploads(uploads: DataFrame, quarantine_location: str) -> None:
    reason = (
        F.when(F.col("content").isNull(), "failed")
        .otherwise("bad_name")
        .alias("reason")
    )
    rejected = uploads.select(
        "upload_id", "path", "modification_time", "received_at", reason
    )
    write_parquet(rejected.distinct(), quarantine_location)


def sync_table(
    target: KeyedTable, uploads: DataFrame, quarantine_location: str
) -> DataFrame:
    """Upsert new and changed uploads into a file table and quarantine failed uploads. No rows are deleted.

    Returns every stored file with its content ``sha256`` and its ``action``, which is ``kept`` if it had no upload.
    """
    _quarantine_failed_uploads(
        uploads.where(F.col("content").isNull()), quarantine_location
    )
    sync_plan = with_actions(latest_uploads(uploads), target.look_up(uploads))
    target.upsert(sync_plan.where(F.col("action") != "skipped"))
    stored = target.read().withColumn("sha256", F.sha2("content", 256)).drop("content")
    return stored.join(sync_plan.select("path", "action"), "path", "left").fillna(
        "kept", ["action"]
    )


def changed_image_quarantine(spark: SparkSession, outputs: Outputs) -> KeyedTable:
    """Return the quarantine table for undecodable synced files. A file stays listed until a valid one replaces it."""
    location = outputs.quarantine("changed_images")
    return KeyedTable(
        spark, location, "path string, label string, problem string", ["path"]
    )


def _stored_versions(
    lookup_keys: DataFrame, root: str, source_versions: KeyedTable
) -> DataFrame:
    """Look up the stored file version for each path in ``lookup_keys``.

    The recorded source timestamp takes precedence because object stores set the modification time on write.
    """
    recorded = source_versions.look_up(lookup_keys).withColumnRenamed(
        "modification_time", "source_time"
    )
    stored = look_up_files(lookup_keys.select("path").distinct(), root).join(
        recorded, ["path", "length"], "left"
    )
    return stored.withColumn(
        "modification_time", F.coalesce("source_time", "modification_time")
    )


def sync_tree_and_features(
    tree: FileTree,
    target: KeyedTable,
    uploads: DataFrame,
    network: Network,
    outputs: Outputs,
) -> DataFrame:
    """Copy new and changed uploads into a directory tree and upsert their features into its feature table.

    The tree is never listed, so the cost scales with the uploads rather than the tree size. Rows are deleted for
    images that are now empty or undecodable. Features are committed before files are copied, so a job interrupted
    between the two steps detects the same changes on retry.

    Returns the merged table with an ``action`` column: ``inserted``, ``updated`` or ``kept``.
    """
    spark = uploads.sparkSession
    is_canonical = paths.is_canonical("path")
    _quarantine_failed_uploads(
        uploads.where(F.col("content").isNull() | ~is_canonical),
        outputs.quarantine("uploads"),
    )
    uploads = uploads.where(is_canonical)
    source_versions = KeyedTable(
        spark, outputs.source_versions, f"path string, {VERSION_FIELDS}", ["path"]
    )
    sync_plan = with_actions(
        latest_uploads(uploads), _stored_versions(uploads, tree.root, source_versions)
    )
    existing = target.look_up(uploads).select("path", F.lit(True).alias("existed"))
    with scratch_tables(spark, "changes") as write_scratch:
        changes = write_scratch(sync_plan.where(F.col("action") != "skipped"))
        images = with_label(changes.where(tree.holds("path")).select("path", "content"))
        embedded = write_scratch(embed_files(runtime.spread(images), network))
        action = (
            F.when(F.col("existed"), "updated").otherwise("inserted").alias("action")
        )
        actions = materialize(
            embedded.select("path")
            .join(existing, "path", "left")
            .select("path", action),
            "actions",
        )
        is_undecodable = F.col("problem").isNotNull()
        changed_image_quarantine(spark, outputs).upsert(
            embedded.withColumn("deleted", ~is_undecodable)
        )
        target.upsert(embedded.withColumn("deleted", is_undecodable))
        write_files(changes, tree.root)
        source_versions.upsert(changes)
    return target.read().join(actions, "path", "left").fillna("kept", ["action"])
