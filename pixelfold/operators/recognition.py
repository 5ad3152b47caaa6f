"""Classification on PCA features, to evaluate how much image information they retain.

``train_df`` and ``test_df`` hold valid rows with the columns path, label and pca_features. Unlabelled training rows are
ignored, and predictions never depend on a test row's label or path.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.batches import to_matrix
from pixelfold.functions import paths
from pixelfold.operators.classes import centroid_items, filter_labelled
from pixelfold.operators.discriminant import LinearClassifier
from pixelfold.operators.neighbours import with_neighbours
from pixelfold.sources.tables import materialize

N_NEIGHBOURS = 5
COMPONENT_COUNTS = (2, 5, 10, 20, 50)


def split_by_path(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training rows (under a ``Training`` folder) and test rows (all others)."""
    return df.where(paths.is_training("path")), df.where(~paths.is_training("path"))


def predict_nearest_centroid(
    train_df: DataFrame, test_df: DataFrame, width: int
) -> DataFrame:
    """Predict the class with the nearest centroid, or null if there are no classes. Ties go to the smallest label."""
    nearest = F.get("neighbours", 0)
    return with_neighbours(test_df, centroid_items(train_df, width), 1, width).select(
        "path",
        "label",
        nearest["label"].alias("predicted"),
        nearest["distance"].alias("distance"),
    )


def predict_knn(
    train_df: DataFrame, test_df: DataFrame, width: int, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Predict the most frequent label among the ``k`` nearest training rows. Ties go to the nearer neighbour."""
    items = filter_labelled(train_df).select(
        F.col("path").alias("key"), "label", F.col("pca_features").alias("vector")
    )
    neighbour_labels = F.col("neighbours.label")

    def count_votes(label: Column, position: Column) -> Column:
        votes = F.array_size(F.filter(neighbour_labels, lambda other: other == label))
        return F.struct(
            votes.alias("votes"), (-position).alias("nearness"), label.alias("label")
        )

    return (
        with_neighbours(test_df, items, k, width, n_items=items.count())
        .withColumn("winner", F.array_max(F.transform(neighbour_labels, count_votes)))
        .selectExpr(
            "path",
            "label",
            "winner.label AS predicted",
            "coalesce(winner.votes, 0) AS votes",
        )
    )


def predict(test_df: DataFrame, classifier: LinearClassifier) -> DataFrame:
    """Return each row's path and label with the ``predicted`` class and its ``probability``."""
    classifier_bc = runtime.broadcast(classifier)

    def classify(batch: pa.Array) -> pa.Array:
        return classifier_bc.value.most_probable(to_matrix(batch))

    prediction = runtime.batch_udf(classify, "predicted string, probability double")(
        "pca_features"
    )
    return test_df.select("path", "label", prediction.alias("verdict")).select(
        "path", "label", "verdict.*"
    )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled rows predicted correctly, or None if there are no labelled rows."""
    is_correct = F.col("label").eqNullSafe(F.col("predicted"))
    return filter_labelled(predictions).agg(F.avg(is_correct.cast("int"))).first()[0]


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count the images for each (label, predicted) pair.

    On the diagonal, ``share_of_label`` is recall and ``share_of_predicted`` is precision.
    """
    pairs = predictions.dropna(subset=["label", "predicted"]).groupBy(
        "label", "predicted"
    )
    n_images = F.col("n_images")
    # These windows run after aggregation, so each partition has one row per class rather than one per image.
    shares = {
        f"share_of_{col}": n_images / F.sum(n_images).over(Window.partitionBy(col))
        for col in ("label", "predicted")
    }
    return pairs.agg(F.count("*").alias("n_images")).withColumns(shares)


def compare_component_counts(
    train_df: DataFrame,
    test_df: DataFrame,
    component_counts: Sequence[int] = COMPONENT_COUNTS,
) -> DataFrame:
    """Evaluate nearest-centroid accuracy for each number of leading components.

    ``best`` marks the smallest count with the highest accuracy. Lower-dimensional centroids are prefixes of the full
    ones, so they are computed only once. ``test_df`` is scanned once per count and should be materialised.
    """
    component_counts = sorted(set(component_counts))
    centroids = materialize(centroid_items(train_df, component_counts[-1]), "centres")

    def evaluate(n_components: int) -> DataFrame:
        queries = filter_labelled(test_df).withColumn(
            "pca_features", F.slice("pca_features", 1, n_components)
        )
        items = centroids.withColumn("vector", F.slice("vector", 1, n_components))
        return with_neighbours(queries, items, 1, n_components).agg(
            F.lit(n_components).alias("n_components"),
            F.count("*").alias("n_test"),
            F.count_if(F.get("neighbours", 0)["label"] == F.col("label")).alias(
                "n_correct"
            ),
        )

    # n_test is the same for every evaluation, so all results are ranked in a single small partition.
    rank_window = Window.partitionBy("n_test").orderBy(
        F.desc("n_correct"), "n_components"
    )
    return reduce(DataFrame.unionByName, map(evaluate, component_counts)).withColumns(
        {
            "accuracy": F.try_divide("n_correct", "n_test"),
            "best": F.row_number().over(rank_window) == 1,
        }
    )
