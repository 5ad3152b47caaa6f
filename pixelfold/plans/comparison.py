"""Compare candidate models by running each through feature extraction, PCA and classification."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.batches import create_small_dataframe
from pixelfold.functions import vectors
from pixelfold.operators import pca, recognition
from pixelfold.plans.extraction import Extraction, extract_features_per_network
from pixelfold.plans.outputs import Outputs
from pixelfold.plans.reduction import fit_and_save
from pixelfold.reports import log_info
from pixelfold.sources.networks import Network, output_width
from pixelfold.sources.tables import write_parquet
from pixelfold.sources.tree import FileTree

COMPARISON_FIELDS = {
    "model_name": "string",
    "usable": "boolean",
    "n_features": "int",
    "n_training": "bigint",
    "n_test": "bigint",
    "mean_norm": "double",
    "explained_variance_pct": "double",
    "n_correct": "bigint",
    "refusal": "string",
    "location": "string",
}
# Every worker keeps all models of a pass in memory. A model that exceeds the byte limit runs in its own pass.
MODELS_PER_PASS = 4
MODEL_BYTES_PER_PASS = 64 * 2**20


def compare_networks(
    spark: SparkSession,
    training: FileTree,
    test: FileTree,
    models: Mapping[str, Callable[[], Network]],
    output: str,
) -> DataFrame:
    """Write one row of ``COMPARISON_FIELDS`` per model. ``models`` maps model names to loader functions.

    Models are loaded in small batches that share the work of reading, decoding and resizing the images. A model that
    cannot produce features is skipped, with its error recorded in ``refusal``. Each evaluated model's features, reducer
    and quarantine table are kept under its ``location``.
    """
    outputs, results, batch = Outputs(output), {}, {}
    for name, load_network in models.items():
        try:
            output_width(network := load_network())
        except ValueError as error:
            log_info(f"model {name} is refused: {error}")
            results[name] = {"model_name": name, "usable": False, "refusal": str(error)}
            continue
        n_bytes = network.nbytes + sum(other.nbytes for other in batch.values())
        if batch and (len(batch) == MODELS_PER_PASS or n_bytes > MODEL_BYTES_PER_PASS):
            results |= _evaluate_networks(spark, training, test, batch, outputs)
            batch = {}
        batch[name] = network
    if batch:
        results |= _evaluate_networks(spark, training, test, batch, outputs)
    ddl = ", ".join(map(" ".join, COMPARISON_FIELDS.items()))
    columns = {
        field: [results[name].get(field) for name in models]
        for field in COMPARISON_FIELDS
    }
    return write_parquet(
        create_small_dataframe(spark, ddl, **columns), outputs.comparison
    )


def _evaluate_networks(
    spark: SparkSession,
    training: FileTree,
    test: FileTree,
    networks: Mapping[str, Network],
    outputs: Outputs,
) -> dict[str, dict]:
    output_dirs = [
        outputs.under(f"Network-{hashlib.sha256(name.encode()).hexdigest()[:16]}")
        for name in networks
    ]
    training_extractions = extract_features_per_network(
        spark, training, output_dirs, list(networks.values())
    )
    test_extractions = extract_features_per_network(
        spark,
        test,
        [output_dir.under("Test") for output_dir in output_dirs],
        list(networks.values()),
    )
    results = {}
    for (name, network), output_dir, *splits in zip(
        networks.items(), output_dirs, training_extractions, test_extractions
    ):
        results[name] = row = {"model_name": name} | _evaluate_features(
            *splits, output_width(network), output_dir
        )
        accuracy = row["n_correct"] / row["n_test"] if row["n_test"] else None
        log_info(
            f"model {name}: {row['n_features']} features, {row['explained_variance_pct']}% of the variance explained, "
            f"test accuracy {accuracy}"
        )
    return results


def _evaluate_features(
    training: Extraction, test: Extraction, width: int, outputs: Outputs
) -> dict:
    n_components = min(pca.N_COMPONENTS, width)
    reducer = fit_and_save(
        training.features, width, outputs.model("reducer"), n_components
    )
    training_scores_df = write_parquet(
        pca.project(training.features, reducer), outputs.reduced, legacy=True
    )
    predictions_df = recognition.predict_nearest_centroid(
        training_scores_df, pca.project(test.features, reducer), n_components
    )
    return {
        "usable": True,
        "n_features": width,
        "n_training": training.n_images,
        "n_test": test.n_images,
        "mean_norm": training.features.agg(F.avg(vectors.norm("features"))).first()[0],
        "explained_variance_pct": reducer.explained_variance_pct,
        "n_correct": predictions_df.where(F.col("label") == F.col("predicted")).count(),
        "location": outputs.root,
    }
