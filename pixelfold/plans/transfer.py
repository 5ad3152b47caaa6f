"""Apply models fitted on a training split to other images to compute PCA scores and predict classes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pixelfold.operators import pca, recognition
from pixelfold.operators.discriminant import LinearClassifier, fit_classifier
from pixelfold.operators.pca import N_COMPONENTS, Reducer
from pixelfold.plans.extraction import extract_features
from pixelfold.plans.outputs import Outputs
from pixelfold.plans.reduction import apply_reducer, reduce_features
from pixelfold.reports import log_info
from pixelfold.sources.model_files import load_model, save_model
from pixelfold.sources.networks import Network, output_width
from pixelfold.sources.tables import write_parquet
from pixelfold.sources.tree import FileTree


@dataclass(frozen=True)
class Recognizer:
    """A fitted scaler, PCA components and classifier, saved with the fingerprint of their feature network."""

    network: str
    reducer: Reducer
    classifier: LinearClassifier


@dataclass(frozen=True)
class Evaluation:
    """Stored predictions and their accuracy on the labelled rows."""

    predictions: DataFrame
    accuracy: float | None


def score_images(
    spark: SparkSession, tree: FileTree, model: str, outputs: Outputs, network: Network
) -> DataFrame:
    """Extract features from an image tree, apply the reducer saved at ``model`` and write the reduced table."""
    reducer = load_model(spark, Reducer, model)
    if output_width(network) != reducer.scaler.width:
        raise ValueError(f"{model} was fitted on the features of another network")
    features = extract_features(spark, tree, outputs, network).features
    return apply_reducer(
        features, reducer, outputs.reduced, outputs.quarantine("features")
    )


def _evaluate(
    test: DataFrame, classifier: LinearClassifier, outputs: Outputs
) -> Evaluation:
    predictions = write_parquet(
        recognition.predict(test, classifier), outputs.predictions
    )
    evaluation = Evaluation(predictions, recognition.accuracy(predictions))
    log_info(f"test accuracy: {evaluation.accuracy}")
    return evaluation


def train_and_evaluate(
    training: DataFrame, test: DataFrame, n_components: int, outputs: Outputs
) -> Evaluation:
    """Train and save a classifier on valid reduced rows, then evaluate the reloaded model on the test rows."""
    spark = training.sparkSession
    location = outputs.model("classifier")
    save_model(spark, fit_classifier(training, n_components), location)
    return _evaluate(test, load_model(spark, LinearClassifier, location), outputs)


def train_recognizer(
    spark: SparkSession,
    tree: FileTree,
    outputs: Outputs,
    network: Network,
    n_components: int = N_COMPONENTS,
) -> str:
    """Extract and reduce training features, fit a classifier on the scores and return the saved model's location."""
    features = extract_features(spark, tree, outputs, network).features
    reduction = reduce_features(features, output_width(network), outputs, n_components)
    classifier = fit_classifier(reduction.reduced, n_components)
    location = outputs.model("recognizer")
    save_model(
        spark, Recognizer(network.fingerprint, reduction.reducer, classifier), location
    )
    return location


def recognize_images(
    spark: SparkSession, tree: FileTree, model: str, outputs: Outputs, network: Network
) -> Evaluation:
    """Predict the class of every image in a tree with the recognizer saved at ``model``."""
    recognizer = load_model(spark, Recognizer, model)
    if recognizer.network != network.fingerprint:
        raise ValueError(f"{model} was trained on the features of another network")
    features = extract_features(spark, tree, outputs, network).features
    return _evaluate(
        pca.project(features, recognizer.reducer), recognizer.classifier, outputs
    )
