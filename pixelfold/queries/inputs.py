"""Layout constants, SQL fragments and readers for the standard tables, shared across queries."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pixelfold import runtime
from pixelfold.operators.pca import N_COMPONENTS
from pixelfold.operators.validation import filter_valid_rows
from pixelfold.plans.outputs import Outputs
from pixelfold.sources.networks import LayerNetwork
from pixelfold.sources.tables import FEATURE_WIDTH, read_table
from pixelfold.sources.tree import FileTree, restore_tree

TRAINING_FOLDER = "scaled/Training"
TEST_FOLDER = "scaled/Test"

SCANNED_FILES_SQL = """
SELECT *, string_split(path, '/')[-2] AS label FROM image_files
WHERE length <> 0 AND ends_with(path, '.jpg') AND NOT regexp_matches(path, '(^|/)[_.]')
"""
VALID_FEATURES_SQL = f"""
SELECT path, label, features::DOUBLE[] AS v, contains(path, '/Training/') AS training FROM image_features
WHERE len(features) = {FEATURE_WIDTH} AND len(list_filter(features, lambda x: isfinite(x))) = {FEATURE_WIDTH}
"""
FEATURE_VALUES_SQL = f"""
SELECT path, label, training, unnest(v) AS x, (generate_subscripts(v, 1) - 1)::INT AS dim FROM ({VALID_FEATURES_SQL})
"""
VALID_SCORES_SQL = f"""
SELECT path, label, pca_features::DOUBLE[] AS v, contains(path, '/Training/') AS training FROM reduced_features
WHERE len(pca_features) = {N_COMPONENTS} AND len(list_filter(pca_features, lambda x: isfinite(x))) = {N_COMPONENTS}
"""


def new_outputs(spark: SparkSession, purpose: str) -> Outputs:
    return Outputs(runtime.new_temp_location(spark, purpose))


def materialize_image_tree(
    spark: SparkSession, data_dir: str, folder: str = TRAINING_FOLDER
) -> FileTree:
    """Write one folder of the ``image_files`` table as files in a temporary directory on shared storage."""
    files = runtime.spread(read_table(spark, data_dir, "image_files"))
    return restore_tree(files, runtime.new_temp_location(spark, "tree"), folder)


def load_full_network(
    spark: SparkSession, data_dir: str, dtype: type = np.float32
) -> LayerNetwork:
    return LayerNetwork.from_table(read_table(spark, data_dir, "network_layers"), dtype)


def load_feature_network(spark: SparkSession, data_dir: str) -> LayerNetwork:
    return load_full_network(spark, data_dir).without_classifier()


def read_valid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_rows(
        read_table(spark, data_dir, "image_features"), "features", FEATURE_WIDTH
    )


def read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_rows(
        read_table(spark, data_dir, "reduced_features"), "pca_features", N_COMPONENTS
    )
