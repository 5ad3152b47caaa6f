"""Per-class statistics in the PCA-reduced space.

Every function expects valid rows with path, label and pca_features. Classes are partially aggregated within each task
before any shuffle, and raw rows are never partitioned by class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelfold.functions import vectors
from pixelfold.operators.grouping import join_group_aggregates, top_per_group
from pixelfold.operators.neighbours import with_neighbours
from pixelfold.sources.tables import materialize

CLOSEST_CLASSES = 3
TYPICAL_IMAGES = 5
GRID_CELL_SIZE = 2.0


def filter_labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("label").isNotNull())


def centroids(df: DataFrame, width: int) -> DataFrame:
    """Return ``label``, ``n_images`` and ``centroid`` for each class. Null labels form their own class."""
    means = ", ".join(
        f"sum(pca_features[{index}]) / count(*)" for index in range(width)
    )
    return df.groupBy("label").agg(
        F.count("*").alias("n_images"), F.expr(f"array({means})").alias("centroid")
    )


def centroid_items(df: DataFrame, width: int) -> DataFrame:
    """Return the centroids of the labelled classes as items for a nearest-neighbour search."""
    return centroids(filter_labelled(df), width).selectExpr(
        "label AS key", "label", "centroid AS vector"
    )


def _with_centroid_distance(df: DataFrame, centroids_df: DataFrame) -> DataFrame:
    joined_df = join_group_aggregates(df, centroids_df, ["label"], size="n_images")
    return joined_df.select(
        "path", "label", vectors.distance("pca_features", "centroid").alias("distance")
    )


def class_spread(df: DataFrame, width: int) -> DataFrame:
    """Return each class's size and centroid, and the RMS and maximum distance of its rows from the centroid."""
    centroids_df = materialize(centroids(df, width), "centres")
    spread_df = (
        _with_centroid_distance(df, centroids_df)
        .groupBy(F.col("label").alias("class"))
        .agg(
            F.sqrt(F.avg(F.pow("distance", 2))).alias("rms_distance"),
            F.max("distance").alias("max_distance"),
        )
    )
    return centroids_df.join(
        spread_df.hint("merge"), F.col("label").eqNullSafe(F.col("class"))
    ).drop("class")


def typical_images(df: DataFrame, width: int, n: int = TYPICAL_IMAGES) -> DataFrame:
    """Return the ``n`` images nearest to each labelled class's centroid, breaking ties by ascending path."""
    distances_df = _with_centroid_distance(
        filter_labelled(df), centroids(filter_labelled(df), width)
    )
    nearest_df = top_per_group(
        distances_df, ["label"], ["distance", "path"], n, rank="rank"
    )
    return nearest_df.select("label", "rank", "path", "distance")


def closest_classes(df: DataFrame, width: int, n: int = CLOSEST_CLASSES) -> DataFrame:
    """Return the ``n`` other classes nearest to each labelled class by centroid, breaking ties by ascending label."""
    centroids_df = materialize(centroid_items(df, width), "centres")
    other_classes = F.slice(
        F.filter("neighbours", lambda neighbour: neighbour["key"] != F.col("key")), 1, n
    )
    return (
        with_neighbours(
            centroids_df, centroids_df, n + 1, width, key="key", vector="vector"
        )
        .select("label", F.posexplode(other_classes).alias("position", "other"))
        .selectExpr(
            "label",
            "position + 1 AS rank",
            "other.label AS other_label",
            "other.distance",
        )
    )


def class_separation(df: DataFrame) -> DataFrame:
    """Run a one-way ANOVA per component, returning the between-class share of variance and the F ratio."""
    n, mean, between, within, n_classes = map(
        F.col, ("n", "mean", "between", "within", "n_classes")
    )
    # The window runs over aggregates, so each partition has one row per class rather than one per image.
    component_window = Window.partitionBy("component")
    mean_squares = F.try_divide(between, n_classes - 1), F.try_divide(
        within, F.col("n_rows") - n_classes
    )
    return (
        filter_labelled(df)
        .select("label", F.posexplode("pca_features").alias("component", "score"))
        .groupBy("component", "label")
        .agg(
            F.count("*").alias("n"),
            F.avg("score").alias("mean"),
            F.var_pop("score").alias("variance"),
        )
        .withColumn(
            "offset",
            mean
            - F.sum(n * mean).over(component_window) / F.sum(n).over(component_window),
        )
        .groupBy("component")
        .agg(
            F.sum(n).alias("n_rows"),
            F.count("*").alias("n_classes"),
            F.sum(n * F.pow("offset", 2)).alias("between"),
            F.sum(n * F.col("variance")).alias("within"),
        )
        .select(
            "component",
            F.try_divide(between, between + within).alias("between_share"),
            F.try_divide(*mean_squares).alias("f_ratio"),
        )
    )


def density_grid(df: DataFrame, cell_size: float = GRID_CELL_SIZE) -> DataFrame:
    """Bin rows on the first two components and return each cell's image count, class count and most frequent class."""
    label, count = F.col("label"), F.col("count")
    cell = [
        F.floor(F.col("pca_features")[axis] / cell_size).alias(f"cell_{name}")
        for axis, name in enumerate("xy")
    ]
    top_class = F.min(
        F.when(label.isNotNull(), F.struct((-count).alias("negated_count"), label))
    )
    return (
        df.groupBy(*cell, label)
        .count()
        .groupBy("cell_x", "cell_y")
        .agg(
            F.sum(count).alias("n_images"),
            F.count(label).alias("n_labels"),
            top_class["label"].alias("top_label"),
            F.coalesce(-top_class["negated_count"], F.lit(0)).alias("top_count"),
        )
    )
