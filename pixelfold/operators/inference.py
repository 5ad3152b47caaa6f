"""Batch inference on decoded images with a frozen network.

Resizing, normalisation and the forward pass are fused into one step, so an image's 588 KiB tensor never leaves the
worker that created it.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.batches import from_matrix
from pixelfold.functions import pixels
from pixelfold.functions.vectors import ELEMENT_TYPES
from pixelfold.operators.images import valid_images
from pixelfold.sources.images import decode_files
from pixelfold.sources.networks import Network

BATCH_SIZE = 4
TOP_CLASSES = 5

log = logging.getLogger(__name__)


def _infer(
    models: Sequence[Network],
    images: Iterator[np.ndarray],
    batch_size: int,
    dtype: type,
) -> list[pa.Array]:
    """Return each model's flattened outputs. Each image is resized once per distinct input size."""
    sizes = {tuple(model.input_size) for model in models}
    outputs = [[] for _ in models]
    while batch := list(itertools.islice(images, batch_size)):
        resized = {
            size: np.stack([pixels.stretch(image, size) for image in batch])
            for size in sizes
        }
        for model, model_outputs in zip(models, outputs):
            tensors = model.normalization(resized[tuple(model.input_size)], model.dtype)
            model_outputs.append(model(tensors).reshape(len(batch), -1))
    return [
        from_matrix(np.concatenate(model_outputs or [np.empty((0, 0))], dtype=dtype))
        for model_outputs in outputs
    ]


def _broadcast_network(network: Network) -> Broadcast:
    log.info("using the %s", network)
    return runtime.broadcast(network)


def network_output(
    image: Column,
    network: Network,
    batch_size: int = BATCH_SIZE,
    element: str = "float",
) -> Column:
    """Return the network's flattened output for an image. A task holds only ``batch_size`` tensors at a time."""
    broadcast = _broadcast_network(network)
    dtype = ELEMENT_TYPES[element]

    def infer(images: Iterator[np.ndarray]) -> pa.Array:
        return _infer([broadcast.value], images, batch_size, dtype)[0]

    return pixels.map_images(image, infer, f"array<{element}>")


def network_outputs(
    image: Column, networks: Sequence[Network], batch_size: int = BATCH_SIZE
) -> Column:
    """Return a struct with one :func:`network_output` field per network, in the order given."""
    broadcasts = list(map(_broadcast_network, networks))
    names = [f"network_{index}" for index in range(len(networks))]

    def infer(images: Iterator[np.ndarray]) -> pa.Array:
        models = [broadcast.value for broadcast in broadcasts]
        return pa.StructArray.from_arrays(
            _infer(models, images, batch_size, np.float32), names
        )

    return pixels.map_images(
        image, infer, ", ".join(f"{name} array<float>" for name in names)
    )


def embed_images(
    images: DataFrame, network: Network, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Replace every valid ``image`` with its ``features``, without a shuffle."""
    features = network_output(F.col("image"), network, batch_size)
    return valid_images(images).withColumn("features", features).drop("image")


def embed_files(files: DataFrame, network: Network) -> DataFrame:
    """Replace each file's ``content`` with ``problem`` and ``features`` (one of which is null), without a shuffle."""
    features = network_output(F.col("image"), network)
    return (
        decode_files(files).withColumn("features", features).drop("image", "nchannels")
    )


def embed_files_per_network(files: DataFrame, networks: Sequence[Network]) -> DataFrame:
    """Like :func:`embed_files`, with a field in ``features`` for each network. Each file is decoded only once."""
    features = network_outputs(F.col("image"), networks)
    return (
        decode_files(files).withColumn("features", features).drop("image", "nchannels")
    )


def top_classes(images: DataFrame, network: Network, n: int = TOP_CLASSES) -> DataFrame:
    """Replace every valid ``image`` with ``n`` rows of rank, class_no and probability; ties go to the lower class."""
    passthrough_cols = [name for name in images.columns if name != "image"]
    classes = F.transform(
        "probabilities",
        lambda value, index: F.struct((-value).alias("negated"), index.alias("no")),
    )
    return (
        valid_images(images)
        .withColumn(
            "probabilities", network_output(F.col("image"), network, element="double")
        )
        .select(
            *passthrough_cols,
            F.posexplode(F.slice(F.sort_array(classes), 1, n)).alias(
                "position", "class"
            ),
        )
        .select(
            *passthrough_cols,
            (F.col("position") + 1).alias("rank"),
            F.col("class.no").alias("class_no"),
            (-F.col("class.negated")).alias("probability"),
        )
    )
