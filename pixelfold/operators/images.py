"""Transformations of decoded images, and reports on images and image files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.functions import paths, pixels
from pixelfold.functions.pixels import CHANNELS, INPUT_SIZE, Size
from pixelfold.sources.images import decode_files

EXACT_INTEGER = "decimal(38, 0)"


def valid_images(images: DataFrame) -> DataFrame:
    return images.where(pixels.is_valid(F.col("image")))


def resize_images(images: DataFrame, size: Size = INPUT_SIZE) -> DataFrame:
    """Resize every valid ``image`` to ``size`` and three channels, without cropping or preserving its aspect ratio."""
    return valid_images(images).withColumn(
        "image", pixels.resize_image(F.col("image"), size)
    )


def resize_digests(images: DataFrame, size: Size = INPUT_SIZE) -> DataFrame:
    """Replace every valid ``image`` with the channel sums and the SHA-256 of its resized RGB bytes."""
    digest = F.col("digest")
    channel_sums = {
        f"sum_{channel}": digest["sums"][index]
        for index, channel in enumerate(CHANNELS)
    }
    return (
        valid_images(images)
        .withColumn("digest", pixels.resized_digest(F.col("image"), size))
        .withColumns(channel_sums | {"sha256": digest["sha256"]})
        .drop("image", "digest")
    )


def normalize_images(images: DataFrame) -> DataFrame:
    """Replace every valid ``image`` with its height, width and ``tensor`` of RGB values in [-1, 1]."""
    image = F.col("image")
    tensor_cols = {
        "height": image["height"],
        "width": image["width"],
        "tensor": pixels.normalize_image(image),
    }
    return valid_images(images).withColumns(tensor_cols).drop("image")


def channel_statistics(images: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of normalised pixels per class and channel.

    The class is the parent folder of the image's origin. Pixel values are summed as integers throughout, so the
    variance is exact and does not depend on partitioning.
    """
    image = F.col("image")
    image_stats = valid_images(images).select(
        paths.decode_uri_strictly(paths.parent_name(image["origin"])).alias("label"),
        (image["height"].cast("bigint") * image["width"]).alias("n_pixels"),
        pixels.compute_channel_stats(image).alias("totals"),
    )

    def sum_stat(name: str) -> Column:
        return F.sum(F.col("totals")[name][F.col("index")].cast(EXACT_INTEGER))

    n_pixels = F.sum("n_pixels")
    scaled_variance = (
        n_pixels * sum_stat("squares") - sum_stat("sums") * sum_stat("sums")
    ).cast("double")
    return (
        image_stats.select(
            "*", F.posexplode(F.lit(list(CHANNELS))).alias("index", "channel")
        )
        .groupBy("label", "channel")
        .agg(
            F.count("*").alias("n_images"),
            n_pixels.alias("n_pixels"),
            (sum_stat("sums").cast("double") / n_pixels / pixels.HALF_RANGE - 1).alias(
                "mean"
            ),
            (
                F.sqrt(F.try_divide(scaled_variance / n_pixels, n_pixels - 1))
                / pixels.HALF_RANGE
            ).alias("std"),
        )
    )


def _dimensions() -> dict[str, Column]:
    return {"height": F.col("image.height"), "width": F.col("image.width")}


def describe_files(files: DataFrame) -> DataFrame:
    """Report whether each file decodes and, if so, its dimensions, mean colour and top-left quadrant mean."""
    height = F.col("height").cast("double")
    width = F.col("width").cast("double")
    sums = F.col("totals.sums")
    corner = F.col("totals.corner")
    stat_cols = _dimensions() | {"totals": pixels.compute_channel_stats(F.col("image"))}
    return (
        decode_files(files)
        .withColumns(stat_cols)
        .select(
            "path",
            F.col("problem").isNull().alias("decodable"),
            "height",
            "width",
            "nchannels",
            *(
                (sums[index] / (height * width)).alias(f"mean_{channel}")
                for index, channel in enumerate(CHANNELS)
            ),
            (
                (corner[0] + corner[1] + corner[2])
                / (3 * F.ceil(height / 2) * F.ceil(width / 2))
            ).alias("corner_mean"),
        )
    )


def find_invalid_files(files: DataFrame) -> DataFrame:
    """Return files that are not intact three-channel images: ``not_image``, ``damaged``, ``grey`` or ``alpha``."""
    n_channels = F.col("nchannels")
    problem = F.coalesce(
        "problem", F.when(n_channels == 1, "grey").when(n_channels == 4, "alpha")
    )
    return (
        decode_files(files)
        .select("path", "label", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def size_profile(files: DataFrame, size: Size = INPUT_SIZE) -> DataFrame:
    """Profile image sizes per dataset, with the distortion from resizing to ``size`` and whether it downscales."""
    height, width = F.col("height"), F.col("width")
    scaled_sides = height.cast("bigint") * size[1], width.cast("bigint") * size[0]
    return (
        decode_files(files)
        .withColumns(_dimensions())
        .where(F.col("problem").isNull())
        .groupBy(paths.get_segment("path", 1).alias("dataset"), height, width)
        .agg(F.count("*").alias("n_images"), F.sum("length").alias("total_bytes"))
        .withColumn("distortion", F.greatest(*scaled_sides) / F.least(*scaled_sides))
        .withColumn("shrinks", (height > size[0]) | (width > size[1]))
    )
