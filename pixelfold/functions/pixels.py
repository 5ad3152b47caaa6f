"""Expressions over decoded images, represented as structs with Spark's image schema.

``data`` holds one byte per channel in row-major order: greyscale, BGR or BGRA. Values computed from pixel data are
null for invalid images.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.batches import restore_nulls

Size = tuple[int, int]

# Height and width of the network's input.
INPUT_SIZE: Size = (224, 224)
# By default, a pixel value v is normalized to v / HALF_RANGE - 1 before inference.
HALF_RANGE = 127.5
# Bicubic filter constants: the Keys (1981) kernel parameter and the fixed-point scale of the weights.
KEYS_A = -0.5
WEIGHT_SCALE = 2**22
# OpenCV type code for three 8-bit channels, as reported by Spark's image source.
BGR_MODE = 16

CHANNELS = ("red", "green", "blue")
INPUTS_PER_BAND = 16
# Keep output batches small, since a result can be a thousand times larger than its input image.
IMAGES_PER_BATCH = 128


def is_valid(image: Column) -> Column:
    """Check whether an image has positive dimensions, 1, 3 or 4 channels, and a matching data length. Never null."""
    height = image["height"]
    width = image["width"]
    channels = image["nChannels"]
    is_complete = F.length(image["data"]) == height.cast("double") * width * channels
    return F.coalesce(
        (height > 0) & (width > 0) & channels.isin(1, 3, 4) & is_complete, F.lit(False)
    )


def _keys_cubic(offsets: np.ndarray) -> np.ndarray:
    x = np.abs(offsets)
    inner_weights = ((KEYS_A + 2) * x - (KEYS_A + 3)) * x * x + 1
    outer_weights = (((x - 5) * x + 8) * x - 4) * KEYS_A
    return np.select([x < 1, x < 2], [inner_weights, outer_weights])


@functools.lru_cache(maxsize=256)
def _build_filter_bands(
    n_inputs: int, n_outputs: int
) -> list[tuple[slice, slice, np.ndarray]]:
    """Build the banded resampling matrix for one axis as (output slice, input slice, weights) blocks.

    Omitting the zeros outside the band keeps the cost linear in image size for large images.
    """
    scale = n_inputs / n_outputs
    filter_scale = max(scale, 1.0)
    bands = []
    for output_indices in np.array_split(
        np.arange(n_outputs), min(max(n_inputs // INPUTS_PER_BAND, 1), n_outputs)
    ):
        centres = (output_indices + 0.5) * scale
        start = max(int(centres[0] - 2 * filter_scale), 0)
        stop = min(int(centres[-1] + 2 * filter_scale) + 1, n_inputs)
        weights = _keys_cubic(
            (np.arange(start, stop) + 0.5 - centres[:, None]) / filter_scale
        )
        weights /= weights.sum(axis=1, keepdims=True)
        weights = (
            np.trunc(weights * WEIGHT_SCALE + np.copysign(0.5, weights)) / WEIGHT_SCALE
        )
        bands.append(
            (
                slice(output_indices[0], output_indices[-1] + 1),
                slice(start, stop),
                weights,
            )
        )
    return bands


def _resample_rows(image: np.ndarray, n_rows: int) -> np.ndarray:
    """Resample to ``n_rows``. Fixed-point weights times bytes are exact in float64, so summation order is irrelevant."""
    if len(image) == n_rows:
        return image
    result = np.empty((n_rows, image[0].size), np.uint8)
    for output_slice, input_slice, weights in _build_filter_bands(len(image), n_rows):
        band = weights @ image[input_slice].astype(np.float64, order="C").reshape(
            weights.shape[1], -1
        )
        band += 0.5
        result[output_slice] = np.clip(band, 0, 255, out=band)
    return result.reshape(n_rows, *image.shape[1:])


def stretch(image: np.ndarray, size: Size = INPUT_SIZE) -> np.ndarray:
    """Resize with a bicubic filter, first horizontally and then vertically, rounding to uint8 after each pass."""
    height, width = size
    return _resample_rows(
        _resample_rows(image.swapaxes(0, 1), width).swapaxes(0, 1), height
    )


@dataclass(frozen=True)
class Normalization:
    """Per-channel RGB normalization, ``(v - mean) / std``. The defaults scale pixel values to [-1, 1]."""

    mean: tuple[float, ...] = (HALF_RANGE,) * 3
    std: tuple[float, ...] = (HALF_RANGE,) * 3

    def __post_init__(self):
        values = np.array([*self.mean, *self.std], np.float64)
        if (
            len(self.mean) != 3
            or len(self.std) != 3
            or not np.isfinite(values).all()
            or 0 in self.std
        ):
            raise ValueError(
                "a normalisation needs three finite means and three finite deviations other than 0"
            )

    def __call__(self, images: np.ndarray, dtype: type = np.float32) -> np.ndarray:
        # NumPy is much faster on whole image rows than on individual RGB triples.
        width = images.shape[-2]
        rows = images.astype(dtype, order="C").reshape(-1, 3 * width)
        rows /= np.tile(self.std, width).astype(dtype)
        rows -= np.tile(np.divide(self.mean, self.std), width).astype(dtype)
        return rows.reshape(images.shape)


UNIT_RANGE = Normalization()


def _iter_rgb_arrays(images: pa.StructArray) -> Iterator[np.ndarray]:
    heights, widths, buffers = images.flatten()
    for height, width, data in zip(heights.to_pylist(), widths.to_pylist(), buffers):
        pixels = np.frombuffer(data.as_buffer(), np.uint8).reshape(height, width, -1)
        yield pixels.repeat(3, axis=2) if pixels.shape[2] == 1 else pixels[:, :, 2::-1]


def map_images(
    image: Column, func: Callable[[Iterator[np.ndarray]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to batches of height x width x RGB uint8 arrays. Greyscale is expanded and alpha is dropped."""

    def transform_images(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), IMAGES_PER_BATCH):
                images = batch.slice(start, IMAGES_PER_BATCH)
                yield restore_nulls(func(_iter_rgb_arrays(images.drop_null())), images)
        runtime.release_memory()

    valid_image = F.when(
        is_valid(image),
        F.struct(*(image[name].alias(name) for name in ("height", "width", "data"))),
    )
    return runtime.batch_udf(transform_images, return_type, evaluate_once=True)(
        valid_image
    )


def resized_digest(image: Column, size: Size = INPUT_SIZE) -> Column:
    """Resize the image to ``size`` and return a struct of its channel ``sums`` and the ``sha256`` of its RGB bytes."""

    def compute_digests(rgb_arrays: Iterator[np.ndarray]) -> pa.Array:
        resized_arrays = (stretch(rgb, size) for rgb in rgb_arrays)
        return pa.array(
            [
                (_channel_sums(resized), hashlib.sha256(resized.tobytes()).hexdigest())
                for resized in resized_arrays
            ],
            pa.struct([("sums", pa.list_(pa.int64())), ("sha256", pa.string())]),
        )

    return map_images(
        image, compute_digests, "struct<sums: array<bigint>, sha256: string>"
    )


def resize_image(image: Column, size: Size = INPUT_SIZE) -> Column:
    """Resize the image to ``size`` and return a three-channel image struct."""

    def resize(rgb_arrays: Iterator[np.ndarray]) -> pa.Array:
        return pa.array(
            [stretch(rgb[:, :, ::-1], size).tobytes() for rgb in rgb_arrays],
            pa.binary(),
        )

    metadata = {"height": size[0], "width": size[1], "nChannels": 3, "mode": BGR_MODE}
    return F.struct(
        image["origin"].alias("origin"),
        *(F.lit(value).alias(name) for name, value in metadata.items()),
        map_images(image, resize, "binary").alias("data"),
    )


def normalize_image(image: Column) -> Column:
    """Normalize the image to floats in [-1, 1], flattened in row, column, RGB order."""

    def normalize(rgb_arrays: Iterator[np.ndarray]) -> pa.Array:
        return pa.array(
            [UNIT_RANGE(rgb).ravel() for rgb in rgb_arrays], pa.list_(pa.float32())
        )

    return map_images(image, normalize, "array<float>")


def _channel_sums(image: np.ndarray) -> np.ndarray:
    return image.sum(axis=0, dtype=np.int64).sum(axis=0)


def compute_channel_stats(image: Column) -> Column:
    """Return a struct of RGB triples: pixel ``sums``, sums of ``squares``, and top-left ``corner`` sums.

    The corner spans half the rows and half the columns, rounded up. It is used to detect flipped images.
    """
    sums_type = pa.list_(pa.int64())

    def compute_image_stats(rgb: np.ndarray) -> tuple[np.ndarray, ...]:
        corner = rgb[: (rgb.shape[0] + 1) // 2, : (rgb.shape[1] + 1) // 2]
        return (
            _channel_sums(rgb),
            _channel_sums(np.square(rgb, dtype=np.uint16)),
            _channel_sums(corner),
        )

    def compute_batch_stats(rgb_arrays: Iterator[np.ndarray]) -> pa.Array:
        fields = [("sums", sums_type), ("squares", sums_type), ("corner", sums_type)]
        return pa.array(
            [compute_image_stats(rgb) for rgb in rgb_arrays], pa.struct(fields)
        )

    return map_images(
        image,
        compute_batch_stats,
        "struct<sums: array<bigint>, squares: array<bigint>, corner: array<bigint>>",
    )
