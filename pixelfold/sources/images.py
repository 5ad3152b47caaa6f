"""Read and decode image files.

Decoded images are many times larger than their source files, so they are never shuffled: reading, validation,
decoding and the caller's per-image transformations all run in one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.functions import formats
from pixelfold.functions.decoding import decode_image
from pixelfold.sources.tree import FileTree, read_files


def decode_files(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``problem``, ``image`` and ``nchannels`` (the source file's channel count).

    If a file cannot be decoded, ``problem`` is ``not_image`` or ``damaged`` and the other two columns are null.
    """
    problem, image = F.col("problem"), F.col("image")
    validated_df = files_df.withColumn(
        "problem", formats.detect_format_error("content")
    )
    decoded_df = validated_df.withColumn(
        "image", decode_image(F.when(problem.isNull(), F.col("content")))
    )
    result_columns = {
        "problem": F.coalesce(problem, F.when(image.isNull(), "damaged")),
        "nchannels": F.when(
            image.isNotNull(),
            F.coalesce(formats.declared_channels("content"), image["nChannels"]),
        ),
    }
    return decoded_df.withColumns(result_columns).drop("content")


def raise_on_invalid_files(invalid_df: DataFrame) -> None:
    """Raise ``ValueError`` with the path and problem of the first invalid file, if there is one."""
    if row := invalid_df.orderBy("path").first():
        raise ValueError(f"bad image file {row.path}: {row.problem}")


def read_images(
    spark: SparkSession,
    tree: FileTree,
    on_error: str = "fail",
    n_partitions: int | None = None,
) -> DataFrame:
    """Return path, label and ``image`` for each valid image in a tree. Paths are partitioned evenly before reading.

    ``on_error`` controls how invalid files are handled: ``fail`` raises an error naming the file; ``drop`` skips it.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    error_expr = F.raise_error(
        F.format_string("bad image file %s: %s", "path", "problem")
    )
    is_valid = F.when(F.col("problem").isNull(), True).otherwise(
        error_expr if on_error == "fail" else False
    )
    return (
        decode_files(read_files(spark, tree, n_partitions))
        .where(is_valid)
        .select("path", "label", "image")
    )
