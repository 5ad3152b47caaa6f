"""Profiling reports on a table of files, for review before a run. They use only paths and lengths, never content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.functions import paths

INFERENCE_PARTITIONS = 48
PREVIEW_ROWS = 5
PREVIEW_WIDTH = 60
ELLIPSIS = "..."


def with_label(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Label each file with the name of its parent folder."""
    return files.withColumn("label", paths.parent_name(path_col))


def scanned_files(files: DataFrame, *folders: str) -> DataFrame:
    """Return the labelled files that an image scan would read, optionally restricted to ``folders``."""
    is_scannable = paths.is_image_name("path") & (F.col("length") != 0)
    return with_label(
        files.where(
            is_scannable & paths.is_under("path", *folders) if folders else is_scannable
        )
    )


def skipped_files(files: DataFrame) -> DataFrame:
    """Return the path, length and ``reason`` for each file that an image scan silently skips."""
    reason = paths.skip_reason("path", "length").alias("reason")
    return files.select("path", "length", reason).where(F.col("reason").isNotNull())


def profile(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and ``n_labels``. A null label counts as a class."""
    label_counts = df.groupBy("label").count()
    return label_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
        F.count("*").alias("n_labels"),
    )


def profile_splits(files: DataFrame) -> DataFrame:
    """Count the images, classes and bytes under each ``<dataset>/<split>/``."""
    return (
        scanned_files(files)
        .where(paths.get_segment("path", 3).isNotNull())
        .groupBy(
            paths.get_segment("path", 1).alias("dataset"),
            paths.get_segment("path", 2).alias("split"),
        )
        .agg(
            F.count("*").alias("n_images"),
            F.count_distinct("label").alias("n_labels"),
            F.sum("length").alias("total_bytes"),
        )
    )


def class_split_counts(
    files: DataFrame, training_folder: str, test_folder: str
) -> DataFrame:
    """Return each class's image count in both splits, and its share of the training images."""
    n_training = scanned_files(files, training_folder).agg(F.count("*")).scalar()
    return (
        scanned_files(files, training_folder, test_folder)
        .groupBy("label")
        .agg(
            F.count_if(paths.is_under("path", training_folder)).alias("n_training"),
            F.count_if(paths.is_under("path", test_folder)).alias("n_test"),
        )
        .withColumn("training_share", F.try_divide("n_training", n_training))
    )


def partition_sizes(files: DataFrame, n_partitions: int) -> DataFrame:
    """Count the files and bytes in each partition, including empty partitions."""
    file_sizes = files.select(F.spark_partition_id().alias("partition_no"), "length")
    all_partitions = files.sparkSession.range(n_partitions, numPartitions=1).selectExpr(
        "int(id) AS partition_no"
    )
    return (
        file_sizes.unionByName(all_partitions, allowMissingColumns=True)
        .groupBy("partition_no")
        .agg(
            F.count("length").alias("n_images"),
            F.coalesce(F.sum("length"), F.lit(0)).alias("total_bytes"),
        )
    )


def rebalance(files: DataFrame, n_partitions: int = INFERENCE_PARTITIONS) -> DataFrame:
    """Repartition files round-robin, which keeps partitions balanced regardless of class skew."""
    return files.repartition(n_partitions)


def truncate_text(text_col: str, width: int = PREVIEW_WIDTH) -> Column:
    truncated = F.concat(
        F.substring(text_col, 1, width - len(ELLIPSIS)), F.lit(ELLIPSIS)
    )
    return F.when(F.length(text_col) > width, truncated).otherwise(F.col(text_col))


def preview(
    df: DataFrame, n: int = PREVIEW_ROWS, order_by: str | None = None
) -> DataFrame:
    """Return up to ``n`` rows, with a truncated copy of each string column as ``<name>_shown``.

    The rows are arbitrary unless ``order_by`` names a unique column.
    """
    head = (df.orderBy(order_by) if order_by else df).limit(n)
    return head.withColumns(
        {
            f"{name}_shown": truncate_text(name)
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )
