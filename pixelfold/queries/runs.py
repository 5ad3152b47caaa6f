"""Queries that run end-to-end pipelines, from images to stored features, scores, exports or predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold import runtime, storage
from pixelfold.functions import vectors
from pixelfold.operators import inference, pca
from pixelfold.plans import comparison, extraction, reduction, sync, transfer, whole_run
from pixelfold.plans.resumable import ResumableExtraction
from pixelfold.queries.images import decoded_images
from pixelfold.queries.inputs import (
    TEST_FOLDER,
    TRAINING_FOLDER,
    load_feature_network,
    materialize_image_tree,
    new_outputs,
)
from pixelfold.reports import log_info
from pixelfold.sources.networks import Network, output_width, get_network_loaders
from pixelfold.sources.tables import FEATURE_WIDTH, read_table, write_parquet
from pixelfold.sources.tree import FileTree


def _with_score_norm(reduced_df: DataFrame) -> DataFrame:
    return reduced_df.withColumn("score_norm", vectors.norm("pca_features"))


def extract_features(
    spark: SparkSession, data_dir: str, network: Network | None = None
) -> DataFrame:
    """Extract and store a labelled feature vector per training image. Defaults to the network in ``data_dir``."""
    network = network or load_feature_network(spark, data_dir)
    tree = materialize_image_tree(spark, data_dir)
    outputs = new_outputs(spark, "extraction")
    result = extraction.extract_features(spark, tree, outputs, network)
    return result.features.withColumn("feature_norm", vectors.norm("features"))


def pretrained_network_features(
    spark: SparkSession, data_dir: str, model_name: str | None = None
) -> DataFrame:
    """Run :func:`extract_features` with a model from ``network_files``, truncated after its final pooling layer.

    Defaults to the first model by name with a 1280-dimensional pooled output, raising ``ValueError`` if there is none.
    """
    loaders = get_network_loaders(read_table(spark, data_dir, "network_files"))
    if model_name is not None:
        return extract_features(spark, data_dir, loaders[model_name]())
    for name, load_network in loaders.items():
        try:
            width = output_width(network := load_network())
        except ValueError as error:
            log_info(f"model {name} is refused: {error}")
            continue
        if width == FEATURE_WIDTH:
            log_info(f"using the model {name}")
            return extract_features(spark, data_dir, network)
    raise ValueError(f"network_files has no model that pools to {FEATURE_WIDTH} values")


def compare_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature statistics and classification performance for each model in ``network_files``."""
    training_tree = materialize_image_tree(spark, data_dir)
    test_tree = materialize_image_tree(spark, data_dir, TEST_FOLDER)
    loaders = get_network_loaders(read_table(spark, data_dir, "network_files"))
    comparison_df = comparison.compare_networks(
        spark,
        training_tree,
        test_tree,
        loaders,
        runtime.new_temp_location(spark, "comparison"),
    )
    return comparison_df.drop("refusal", "location")


def images_to_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the training images and return the reduced table with its explained variance."""
    output_dir = runtime.new_temp_location(spark, "run")
    result = whole_run.run(
        spark,
        materialize_image_tree(spark, data_dir),
        output_dir,
        load_feature_network(spark, data_dir),
    ).reduction
    explained_variance = F.lit(result.reducer.explained_variance_pct).cast("double")
    return _with_score_norm(result.reduced).withColumn(
        "explained_variance_pct", explained_variance
    )


def archives_to_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the zipped dataset, run the full pipeline on it and return one summary row."""
    staging_result, run_result = whole_run.stage_and_run(
        read_table(spark, data_dir, "dataset_archives"),
        FileTree(runtime.new_temp_location(spark, "tree"), TRAINING_FOLDER),
        runtime.new_temp_location(spark, "run"),
        load_feature_network(spark, data_dir),
        cache=True,
    )
    summary_df = run_result.summary().drop(
        "features_location", "parquet_location", "csv_location"
    )
    return summary_df.select(
        F.lit(staging_result.n_files).cast("bigint").alias("n_staged"), "*"
    )


def resume_interrupted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the pipeline as soon as it has stored some features, then resume it to completion.

    Returns the norm of each image's PCA scores and the ``attempt`` that extracted its features.
    """
    tree = materialize_image_tree(spark, data_dir)
    network = load_feature_network(spark, data_dir)
    outputs = new_outputs(spark, "run")
    first_attempt = ResumableExtraction(spark, tree, outputs, network, n_slices=2)
    for slice_df in first_attempt.steps():
        if not slice_df.where(F.col("problem").isNull()).isEmpty():
            break
    reduced_df = whole_run.run(
        spark, tree, outputs.root, network, n_slices=1
    ).reduction.reduced
    attempts_df = first_attempt.progress.read().select("path", "attempt")
    return _with_score_norm(reduced_df).drop("pca_features").join(attempts_df, "path")


def merge_changed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the training features, then merge the uploads, running inference only on new and replaced files."""
    tree = FileTree(
        materialize_image_tree(spark, data_dir, folder="").root, TRAINING_FOLDER
    )
    storage.make_folder(spark, tree.location)
    network = load_feature_network(spark, data_dir)
    outputs = new_outputs(spark, "merge")
    table = sync.feature_table(spark, runtime.new_temp_location(spark, "features"))
    table.insert(extraction.extract_features(spark, tree, outputs, network).features)
    merged_df = sync.sync_tree_and_features(
        tree, table, read_table(spark, data_dir, "image_uploads"), network, outputs
    )
    return merged_df.select(
        "path",
        "label",
        "features",
        vectors.norm("features").alias("feature_norm"),
        "action",
    )


def pixels_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the decoded images, write the features to Parquet, then fit and apply PCA."""
    embeddings_df = inference.embed_images(
        decoded_images(spark, data_dir), load_feature_network(spark, data_dir)
    )
    features_df = write_parquet(
        embeddings_df, new_outputs(spark, "pixels").features, legacy=True
    )
    return _with_score_norm(pca.project(features_df, pca.fit_reducer(features_df)))


def score_test_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a reducer on the training images, then use it to compute PCA scores for the test images."""
    network = load_feature_network(spark, data_dir)
    outputs = new_outputs(spark, "scoring")
    training_df = extraction.extract_features(
        spark, materialize_image_tree(spark, data_dir), outputs, network
    ).features
    model_path = outputs.model("reducer")
    reduction.fit_and_save(training_df, output_width(network), model_path)
    test_tree = materialize_image_tree(spark, data_dir, TEST_FOLDER)
    return _with_score_norm(
        transfer.score_images(
            spark, test_tree, model_path, outputs.under("Test"), network
        )
    )


def classify_test_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a transfer learning classifier on the training images and predict labels for the test images."""
    network = load_feature_network(spark, data_dir)
    outputs = new_outputs(spark, "recognition")
    model = transfer.train_recognizer(
        spark, materialize_image_tree(spark, data_dir), outputs, network
    )
    test_tree = materialize_image_tree(spark, data_dir, TEST_FOLDER)
    evaluation = transfer.recognize_images(
        spark, test_tree, model, outputs.under("Test"), network
    )
    return evaluation.predictions.select("path", "label", "predicted")
