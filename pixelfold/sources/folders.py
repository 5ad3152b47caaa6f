"""Read and write individual files from Spark tasks using Arrow file systems."""

from __future__ import annotations

import contextlib
import functools
import itertools
import os
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator

from pyarrow import fs
from pyspark.sql import SparkSession

from pixelfold import storage
from pixelfold.functions import paths

LISTING_BATCH_SIZE = 1024


@functools.cache
def _get_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme.startswith('s3') else scheme}://{authority}/"
    )


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop location. Workers cache one client per store."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    filesystem, base_path = _get_filesystem(scheme, authority)
    return filesystem, f"{base_path.rstrip('/')}/{path}" if base_path else path


class Folder:
    """Task-side access to files under a qualified location. In-progress writes are staged in ``temp_subdir``."""

    def __init__(self, location: str, temp_subdir: str = ""):
        self._filesystem, self._root = open_location(location)
        self._drafts = posixpath.join(self._root, temp_subdir)
        self._is_mounted = self._filesystem.type_name == "local"
        self._known_folders: set[str] = set()

    def _resolve(self, path: str) -> str:
        if any(segment in paths.SPECIAL_SEGMENTS for segment in path.split("/")):
            raise ValueError(f"{path!r} is not a plain relative path")
        return posixpath.join(self._root, path)

    def children(self, path: str) -> Iterator[fs.FileInfo]:
        """Yield the direct children of a subfolder, or of this folder if ``path`` is empty."""
        folder = self._resolve(path) if path else self._root
        if not self._is_mounted:
            yield from self._filesystem.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            )
        elif os.path.isdir(folder):
            with os.scandir(folder) as entries:
                while path_batch := [
                    entry.path
                    for entry in itertools.islice(entries, LISTING_BATCH_SIZE)
                ]:
                    yield from self._filesystem.get_file_info(path_batch)

    def info(self, path: str) -> fs.FileInfo:
        return self._filesystem.get_file_info(self._resolve(path))

    def read(self, path: str) -> bytes:
        with self._filesystem.open_input_file(self._resolve(path)) as stream:
            return stream.read()

    def write(
        self, path: str, chunks: Iterable[bytes], modified_micros: int | None = None
    ) -> None:
        """Write a file atomically, even with concurrent task attempts.

        The modification time ``modified_micros`` is only applied on mounted file systems.
        """
        target_path = self._resolve(path)
        chunks = iter(chunks)
        first_chunks = list(itertools.islice(chunks, 2))
        if len(first_chunks) < 2 and self._filesystem.type_name in ("s3", "gcs"):
            # Write directly: an object only becomes visible on close, and this content is known to be complete.
            self._put(target_path, first_chunks)
            return
        temp_path = posixpath.join(self._drafts, f".{uuid.uuid4().hex}.part")
        self._make_parent(temp_path)
        try:
            self._put(temp_path, itertools.chain(first_chunks, chunks))
            if modified_micros is not None and self._is_mounted:
                os.utime(temp_path, ns=(modified_micros * 1000, modified_micros * 1000))
            self._make_parent(target_path)
            self._filesystem.move(temp_path, target_path)
        except BaseException:
            with contextlib.suppress(OSError):
                self._filesystem.delete_file(temp_path)
            raise

    def _put(self, file_path: str, chunks: Iterable[bytes]) -> None:
        with self._filesystem.open_output_stream(file_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)

    def _make_parent(self, file_path: str) -> None:
        if (parent := posixpath.dirname(file_path)) not in self._known_folders:
            self._filesystem.create_dir(parent)
            self._known_folders.add(parent)


@contextlib.contextmanager
def writing_to(spark: SparkSession, root: str) -> Iterator[Callable[[], Folder]]:
    """Yield a factory that tasks use to open ``root``. Temporary files left by failed tasks are deleted on exit."""
    with storage.TemporaryFolder(spark, root, ".drafts") as temp_dir:
        yield functools.partial(
            Folder, storage.qualify(spark, root), posixpath.basename(temp_dir)
        )
