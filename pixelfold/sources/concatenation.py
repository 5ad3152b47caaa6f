"""Parallel file concatenation on a mounted file system, where each task can write a byte range of the output."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pixelfold import runtime, storage
from pixelfold.sources.folders import open_location

# Byte ranges are aligned to this size so that no two nodes write to the same block of the file.
RANGE_BYTES = 64 * 2**20
CHUNK_BYTES = 2**20


def concatenate(
    spark: SparkSession, sources: Sequence[str], folder: str, name: str
) -> None:
    """Concatenate ``sources`` in order into a new file ``name`` in ``folder``, committing it atomically.

    Each task copies one byte range. Retries are idempotent: every attempt writes the same bytes at the same offset.
    """
    sources = [storage.qualify(spark, source) for source in sources]
    file_offsets = [
        0,
        *itertools.accumulate(storage.file_size(spark, source) for source in sources),
    ]
    n_ranges = file_offsets[-1] // RANGE_BYTES + 1
    ranges_df = spark.range(0, n_ranges * RANGE_BYTES, RANGE_BYTES, n_ranges).select(
        "id", F.col("id") + RANGE_BYTES
    )
    with storage.TemporaryFolder(spark, folder, ".drafts") as temp_dir:
        temp_path = storage.qualify(spark, storage.join(temp_dir, name))

        def copy_ranges(byte_ranges: Iterator[dict]) -> Iterator[dict]:
            for start, stop in map(dict.values, byte_ranges):
                with open(
                    os.open(
                        open_location(temp_path)[1], os.O_WRONLY | os.O_CREAT, 0o666
                    ),
                    "wb",
                ) as target:
                    target.seek(start)
                    n_bytes = sum(
                        map(
                            target.write,
                            _read_byte_range(sources, file_offsets, start, stop),
                        )
                    )
                yield {"n_bytes": n_bytes}

        bytes_copied = (
            runtime.map_records(ranges_df, copy_ranges, "n_bytes bigint")
            .agg(F.sum("n_bytes"))
            .first()[0]
        )
        if not bytes_copied == storage.file_size(spark, temp_path) == file_offsets[-1]:
            raise OSError(f"the tasks could not put {name} together in {folder}")
        storage.rename(spark, temp_path, storage.join(folder, name))


def _read_byte_range(
    sources: Sequence[str], file_offsets: Sequence[int], start: int, stop: int
) -> Iterator[bytes]:
    """Yield bytes ``[start, stop)`` of the concatenated sources, whose boundaries are given by ``file_offsets``."""
    for source, (file_start, file_end) in zip(
        sources, itertools.pairwise(file_offsets)
    ):
        if chunk_offsets := range(
            max(file_start, start), min(file_end, stop), CHUNK_BYTES
        ):
            filesystem, path = open_location(source)
            with filesystem.open_input_file(path) as file:
                for offset in chunk_offsets:
                    yield file.read_at(
                        min(CHUNK_BYTES, chunk_offsets.stop - offset),
                        offset - file_start,
                    )
