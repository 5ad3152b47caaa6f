"""A random forest trained with MLlib and stored as flat arrays for inference.

This lets a task score candidates while their source text is still in memory, so redaction needs no join.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold import runtime, storage

N_TREES = 40
MAX_DEPTH = 10


def fit_forest(train_df: DataFrame, seed: int = 0) -> RandomForestClassificationModel:
    """Fit a random forest on a ``features`` array column and a binary (0 or 1) ``label`` column."""
    classifier = RandomForestClassifier(
        numTrees=N_TREES, maxDepth=MAX_DEPTH, featureSubsetStrategy="0.4", seed=seed
    )
    return classifier.fit(train_df.withColumn("features", array_to_vector("features")))


@dataclass(frozen=True)
class Forest:
    """Flattened node arrays for all trees. Both child indices of a leaf point to the leaf itself."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    left: np.ndarray
    right: np.ndarray
    positive_shares: np.ndarray

    @classmethod
    def of(cls, spark: SparkSession, model: RandomForestClassificationModel) -> Forest:
        """Convert an MLlib model by saving it and reading back its node data."""
        class_counts = F.col("impurityStats")
        positives = F.coalesce(F.get(class_counts, 1), F.lit(0.0))
        columns = (
            "id",
            F.greatest("split.featureIndex", F.lit(0)),
            F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0)),
            *(
                F.when(F.col(child) < 0, F.col("id")).otherwise(F.col(child))
                for child in ("leftChild", "rightChild")
            ),
            F.coalesce(
                F.try_divide(positives, class_counts[0] + positives), F.lit(0.0)
            ),
        )
        with runtime.temporary_folder(spark, "forest") as temp_dir:
            model.save(storage.join(temp_dir, "model"))
            model_df = spark.read.parquet(
                storage.escape_glob(storage.join(temp_dir, "model", "data"))
            )
            nodes = (
                model_df.select("treeID", "nodeData.*")
                .select("treeID", *columns)
                .toArrow()
            )
        nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        _, ids, features, thresholds, left, right, probs = (
            column.to_numpy() for column in nodes.columns
        )
        tree_offsets = np.arange(len(ids)) - ids
        return cls(
            np.flatnonzero(ids == 0),
            features,
            thresholds,
            tree_offsets + left,
            tree_offsets + right,
            probs,
        )

    @property
    def nbytes(self) -> int:
        return sum(array.nbytes for array in astuple(self))

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of the feature matrix."""
        nodes = np.tile(self.roots, (len(feature_matrix), 1))
        while (self.left[nodes] != nodes).any():
            values = np.take_along_axis(feature_matrix, self.features[nodes], axis=1)
            nodes = np.where(
                values <= self.thresholds[nodes], self.left[nodes], self.right[nodes]
            )
        return self.positive_shares[nodes].mean(axis=1)
