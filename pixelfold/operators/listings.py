"""Reports on storage bucket listings.

A listing is a snapshot identified by ``bucket_name`` and ``listed_at``. Each row has an ``object_key``, ``size_bytes``
and ``last_modified``, and may be duplicated. Object-level shuffles always partition on the object key, so a bucket
that holds most of the objects does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelfold.functions import paths, vectors
from pixelfold.operators.grouping import join_group_aggregates

LISTING_KEY = ["bucket_name", "listed_at"]
# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def _total_bytes(size_col: str) -> Column:
    return F.coalesce(F.sum(size_col), F.lit(0)).alias("total_bytes")


def current_objects(listings: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each bucket's latest listing."""
    latest = listings.groupBy("bucket_name").agg(
        F.max("listed_at").alias("latest"), F.count("*").alias("n_rows")
    )
    joined = join_group_aggregates(listings, latest, ["bucket_name"], size="n_rows")
    return (
        joined.where(F.col("listed_at") == F.col("latest"))
        .select(listings.columns)
        .distinct()
    )


def bucket_inventory(listings: DataFrame, test_folder: str = "Test") -> DataFrame:
    """Return each bucket's current object count, total size and number of objects under ``test_folder``."""
    return (
        current_objects(listings.drop("last_modified"))
        .groupBy(LISTING_KEY)
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(paths.is_under("object_key", test_folder)).alias("n_test_files"),
            _total_bytes("size_bytes"),
        )
    )


def folder_inventory(listings: DataFrame) -> DataFrame:
    """Return each folder's object count, total size and latest modification time, including subfolders.

    Objects are pre-aggregated by parent folder, so ancestors are exploded per folder rather than per object.
    """
    max_last_modified = F.max("last_modified").alias("last_modified")
    return (
        current_objects(listings)
        .groupBy("bucket_name", paths.parent_folder("object_key").alias("folder"))
        .agg(
            F.count("*").alias("n_files"), _total_bytes("size_bytes"), max_last_modified
        )
        .select(
            "*", F.posexplode(paths.ancestor_folders("folder")).alias("depth", "prefix")
        )
        .groupBy("bucket_name", "prefix", "depth")
        .agg(
            F.sum("n_files").alias("n_files"),
            _total_bytes("total_bytes"),
            max_last_modified,
        )
    )


def listing_changes(listings: DataFrame) -> DataFrame:
    """Return the objects ``added``, ``removed`` or ``changed`` between consecutive listings of each bucket.

    Each row is used in up to two comparisons: as the new side of its own listing and the old side of the next.
    Grouping both sides by object diffs all listings and deduplicates rows in a single shuffle.
    """
    bucket_window = Window.partitionBy("bucket_name").orderBy("listed_at")
    timeline = (
        listings.groupBy(LISTING_KEY)
        .count()
        .withColumns(
            {
                "previous": F.lag("listed_at").over(bucket_window),
                "next": F.lead("listed_at").over(bucket_window),
            }
        )
    )
    comparison_times = F.array(
        F.col("next"), F.when(F.col("previous").isNotNull(), F.col("listed_at"))
    )
    is_old = F.col("side") == 0

    def pivot_sides(column: str, suffix: str) -> list[Column]:
        return [
            F.max(F.when(is_old, F.col(column))).alias(f"old_{suffix}"),
            F.max(F.when(~is_old, F.col(column))).alias(f"new_{suffix}"),
        ]

    change_type = (
        F.when(F.col("old_side").isNull(), "added")
        .when(F.col("new_side").isNull(), "removed")
        .when(
            (F.col("old_size") != F.col("new_size"))
            | (F.col("old_time") != F.col("new_time")),
            "changed",
        )
    )
    return (
        join_group_aggregates(listings, timeline, LISTING_KEY, size="count")
        .select("*", F.posexplode(comparison_times).alias("side", "compared_at"))
        .where(F.col("compared_at").isNotNull())
        .groupBy("bucket_name", F.col("compared_at").alias("listed_at"), "object_key")
        .agg(
            *pivot_sides("side", "side"),
            *pivot_sides("size_bytes", "size"),
            *pivot_sides("last_modified", "time"),
        )
        .select(
            *LISTING_KEY,
            "object_key",
            change_type.alias("change"),
            "old_size",
            "new_size",
        )
        .where(F.col("change").isNotNull())
    )


def extraction_coverage(
    listings: DataFrame, features: DataFrame, width: int, folder: str, scheme: str
) -> DataFrame:
    """Reconcile the current images in each bucket's ``folder`` with a feature table keyed by image URI.

    Returns the paths flagged as ``missing`` (no feature row), ``unusable`` (invalid vector) or ``orphan`` (no image).
    """
    key = F.col("object_key")
    is_image = (
        paths.is_under(key, folder)
        & paths.is_image_name(key)
        & ~F.col("size_bytes").eqNullSafe(0)
    )
    uri = F.concat(F.lit(f"{scheme}://"), "bucket_name", F.lit("/"), key)
    images = current_objects(listings.drop("last_modified")).where(is_image)
    expected = images.select(
        uri.alias("path"), "size_bytes", F.lit(True).alias("listed")
    )
    extracted = features.select(
        "path", vectors.is_valid_vector("features", width).alias("usable")
    )
    problem = (
        F.when(F.col("usable").isNull(), "missing")
        .when(F.col("listed").isNull(), "orphan")
        .when(~F.col("usable"), "unusable")
    )
    reconciled = expected.join(extracted, "path", "full").select(
        "path", problem.alias("problem"), "size_bytes"
    )
    return reconciled.where(F.col("problem").isNotNull())


def estimate_holdings(listings: DataFrame) -> DataFrame:
    """Estimate each bucket's distinct file, image and class counts across all listings.

    Only HyperLogLog sketches are shuffled.
    """

    def approx_distinct(column: Column) -> Column:
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(
                F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_BITS
            )
        )

    key = F.col("object_key")
    image_key = F.when(paths.has_image_suffix(key), key)
    return listings.groupBy("bucket_name").agg(
        F.count("*").alias("n_rows"),
        approx_distinct(key).alias("approx_files"),
        approx_distinct(image_key).alias("approx_images"),
        approx_distinct(paths.parent_name(image_key)).alias("approx_classes"),
    )


def bucket_status(listing_sizes: DataFrame) -> DataFrame:
    """Return each bucket's latest listing, with the previous file count and the total number of listings.

    ``listing_sizes`` must have one row per listing and an ``n_files`` column.
    """
    bucket_window = Window.partitionBy("bucket_name")
    return (
        listing_sizes.withColumns(
            {
                "previous_files": F.lag("n_files").over(
                    bucket_window.orderBy("listed_at")
                ),
                "n_listings": F.count("*").over(bucket_window),
                "latest": F.max("listed_at").over(bucket_window),
            }
        )
        .where(F.col("listed_at") == F.col("latest"))
        .drop("latest")
    )
