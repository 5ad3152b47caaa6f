"""Small-file I/O and directory listings using the same Hadoop file systems that Spark uses for tables.

These helpers are for models and commit records. Bulk data is always read and written in Spark tasks.
"""

from __future__ import annotations

import posixpath
import re
import uuid

from pyspark.sql import SparkSession

# JVM calls return data byte by byte. Above this size, reading with a Spark job is faster.
SMALL_FILE_BYTES = 2**20
# Data is copied several times when sent to the JVM, so writes are split into chunks of this size.
BYTES_PER_CALL = 2**18


def join(folder: str, *names: str) -> str:
    """Append names to a folder's path or URI, skipping empty ones."""
    return "/".join([folder.rstrip("/"), *(name.strip("/") for name in names if name)])


def escape_glob(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the location as a literal path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, including its scheme, so it resolves the same way on every node."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def to_uri(spark: SparkSession, location: str) -> str:
    """Return the qualified, percent-encoded location for APIs that require a strict URI."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toUri().toString()


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    filesystem, path = _get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    filesystem, path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(path):
        return []
    names = (status.getPath().getName() for status in filesystem.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def file_size(spark: SparkSession, location: str) -> int:
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.getFileStatus(path).getLen()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    if file_size(spark, location) > SMALL_FILE_BYTES:
        # Spark's reader skips hidden files, so those fall back to the slower JVM read below.
        if (
            files := spark.read.format("binaryFile")
            .load(escape_glob(location))
            .select("content")
            .collect()
        ):
            return bytes(files[0].content)
    filesystem, path = _get_filesystem_and_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a file, overwriting it if it exists."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    stream = filesystem.create(path, True)
    try:
        for start in range(0, len(content), BYTES_PER_CALL):
            stream.write(content[start : start + BYTES_PER_CALL])
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, raising ``FileExistsError`` if the target exists or the rename fails."""
    filesystem, path = _get_filesystem_and_path(spark, target)
    if filesystem.exists(path) or not filesystem.rename(
        _get_filesystem_and_path(spark, source)[1], path
    ):
        raise FileExistsError(f"{target} was written by another job")


def publish_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
    temp_location = join(
        posixpath.dirname(location) or ".", f".draft-{uuid.uuid4().hex}"
    )
    write_bytes(spark, temp_location, content)
    rename(spark, temp_location, location)


class RollingFiles:
    """Publishes files and retains the latest ``n_kept``. Only files published by this instance are deleted."""

    def __init__(self, spark: SparkSession, n_kept: int):
        self._spark, self._n_kept = spark, n_kept
        self._published: list[str] = []

    def publish(self, location: str, content: bytes) -> None:
        publish_bytes(self._spark, location, content)
        self._published.append(location)
        if len(self._published) > self._n_kept:
            filesystem, path = _get_filesystem_and_path(
                self._spark, self._published.pop(0)
            )
            filesystem.delete(path, False)


class TemporaryFolder:
    """Context manager that creates a uniquely named folder under ``parent`` and deletes it on exit."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self.location = join(parent, f"{purpose}-{uuid.uuid4().hex}")
        self._filesystem, self._path = _get_filesystem_and_path(spark, self.location)

    def __enter__(self) -> str:
        self._filesystem.mkdirs(self._path)
        return self.location

    def __exit__(self, *_exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)
