"""Queries for image decoding, preprocessing and network inference."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pixelfold import runtime
from pixelfold.functions import vectors
from pixelfold.operators import dataset, images, inference
from pixelfold.plans.extraction import validate_images
from pixelfold.queries.inputs import (
    TRAINING_FOLDER,
    load_feature_network,
    new_outputs,
    load_full_network,
)
from pixelfold.sources.networks import Network
from pixelfold.sources.tables import read_table

INNER_LAYER = "bottleneck"


def _read_image_files(spark: SparkSession, data_dir: str, *folders: str) -> DataFrame:
    return runtime.spread(
        dataset.scanned_files(read_table(spark, data_dir, "image_files"), *folders)
    )


def image_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each image file and return its size and mean colour, or flag it as undecodable."""
    return images.describe_files(_read_image_files(spark, data_dir))


def image_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile image sizes per dataset folder, including the effect of resizing to the network's input size."""
    return images.size_profile(_read_image_files(spark, data_dir))


def image_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine corrupt, greyscale and four-channel training images.

    If ``strict`` is set, raise an error naming one invalid file instead.
    """
    quarantine_location = new_outputs(spark, "validation").quarantine("images")
    return validate_images(
        _read_image_files(spark, data_dir, TRAINING_FOLDER), quarantine_location, strict
    )


def decoded_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``image_pixels`` partitioned across all cores, since resizing is expensive relative to the input size."""
    return runtime.spread(read_table(spark, data_dir, "image_pixels"))


def image_resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each decoded image to the network's input size and return the result's channel sums and digest."""
    return images.resize_digests(decoded_images(spark, data_dir))


def image_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each decoded image to an RGB tensor in [-1, 1] without resizing it."""
    return images.normalize_images(read_table(spark, data_dir, "image_pixels"))


def class_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of the normalised input pixels per class and colour channel."""
    return images.channel_statistics(read_table(spark, data_dir, "image_pixels"))


def _embed(spark: SparkSession, data_dir: str, network: Network) -> DataFrame:
    embedded = inference.embed_images(decoded_images(spark, data_dir), network)
    return embedded.withColumn("feature_norm", vectors.norm("features"))


def image_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract pooled features from each decoded image using the frozen network without its classification head."""
    return _embed(spark, data_dir, load_feature_network(spark, data_dir))


def inner_layer_embed(
    spark: SparkSession, data_dir: str, layer: str = INNER_LAYER
) -> DataFrame:
    """Return the flattened output of ``layer`` for each decoded image. An unknown layer name raises an error."""
    return _embed(spark, data_dir, load_full_network(spark, data_dir).cut_after(layer))


def network_top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each image's top five classes with the full network, using double precision to rank near ties."""
    return inference.top_classes(
        decoded_images(spark, data_dir), load_full_network(spark, data_dir, np.float64)
    )
