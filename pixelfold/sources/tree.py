"""Distributed file tree I/O. Executors list, read and write the files, so no single node holds the full listing."""

from __future__ import annotations

import collections
import functools
import math
import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pixelfold import runtime, storage
from pixelfold.batches import create_small_dataframe, to_records
from pixelfold.functions import paths
from pixelfold.sources.folders import Folder, writing_to
from pixelfold.sources.tables import Store, materialize

VERSION_FIELDS = "modification_time timestamp, length bigint"
FILES_PER_TASK = 4000
BYTES_PER_TASK = 256 * 2**20
FOLDERS_PER_TASK = 64
# Cost budget per listing task. Once it is spent, unvisited subfolders are deferred to the next job.
LISTING_EFFORT = 20_000
LISTING_COST_PER_FOLDER = 100


@dataclass(frozen=True)
class FileTree:
    """The files at any depth under ``root/folder`` whose names match ``pattern``.

    Paths are relative to ``root``. Empty files and hidden paths are excluded.
    """

    root: str
    folder: str = ""
    pattern: str = f"*{paths.IMAGE_SUFFIX}"

    @property
    def location(self) -> str:
        return storage.join(self.root, self.folder)

    def holds(self, path: Column | str) -> Column:
        """Return whether a non-empty file at ``path``, relative to ``root``, would belong to the tree."""
        return (
            paths.is_under(path, self.folder)
            & paths.name_matches(path, self.pattern)
            & ~paths.is_hidden(path)
        )

    def listing(self, spark: SparkSession, store: Store | None = None) -> DataFrame:
        """Return the path, label, modification_time and length of each file. ``store`` materialises the listing."""
        base_uri = storage.qualify(spark, self.location)
        if not storage.exists(spark, base_uri):
            raise FileNotFoundError(f"there is no folder {base_uri}")
        files_df = list_files(spark, [base_uri], store).select(
            F.concat_ws("/", F.lit(self.folder.strip("/") or None), "path").alias(
                "path"
            ),
            paths.parent_name(F.concat_ws("/", "root", "path")).alias("label"),
            "modification_time",
            "length",
        )
        return files_df.where(self.holds("path") & (F.col("length") > 0))


def read_files(
    spark: SparkSession, tree: FileTree, partitions: int | None = None
) -> DataFrame:
    """Return one row per file with its path, label, modification_time, length and content."""
    return fetch_files(tree.listing(spark), tree.root, partitions)


def task_count(files_df: DataFrame) -> int:
    """Return the number of tasks to use, based on the file count and total ``length``.

    The result is rounded up to a multiple of the core count so that no core is idle.
    """
    n_files, n_bytes = files_df.agg(
        F.count("*"), F.sum(F.col("length").cast("double"))
    ).first()
    min_tasks = min(
        max(n_files / FILES_PER_TASK, (n_bytes or 0) / BYTES_PER_TASK), n_files
    )
    n_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(min_tasks / n_cores), 1)


def fetch_files(
    files_df: DataFrame, root: str, partitions: int | None = None
) -> DataFrame:
    """Evenly repartition rows with ``path`` and ``length``, then add each file's ``content`` from under ``root``."""
    location = storage.qualify(files_df.sparkSession, root)

    def fetch_partition(files: Iterator[dict]) -> Iterator[dict]:
        folder = Folder(location)
        for file in files:
            yield file | {"content": folder.read(file["path"])}

    repartitioned_df = files_df.repartition(partitions or task_count(files_df))
    return runtime.map_records(
        repartitioned_df, fetch_partition, f"{files_df.schema.toDDL()}, content binary"
    )


def write_files(files_df: DataFrame, root: str) -> int:
    """Write rows of path, modification_time and content as files under ``root`` and return the file count."""
    output_df = files_df.select(
        "path", "content", F.unix_micros("modification_time").alias("modified_micros")
    )
    spark = files_df.sparkSession
    with writing_to(spark, root) as open_folder, runtime.default_settings(
        spark, runtime.FILE_SETTINGS
    ):

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            folder = open_folder()
            for batch in batches:
                for file in to_records([batch]):
                    folder.write(
                        file["path"], [file["content"]], file["modified_micros"]
                    )
                yield pa.record_batch({"n_files": [batch.num_rows]})

        return (
            runtime.map_batches(output_df, write_partition, "n_files bigint")
            .agg(F.sum("n_files"))
            .first()[0]
            or 0
        )


def restore_tree(files_df: DataFrame, root: str, folder: str) -> FileTree:
    """Extract one folder from a table of files into ``root`` and return it as a :class:`FileTree`."""
    storage.make_folder(files_df.sparkSession, storage.join(root, folder))
    write_files(files_df.where(paths.is_under("path", folder)), root)
    return FileTree(root, folder)


def _get_file_version(info: fs.FileInfo) -> dict:
    return {"modification_time": info.mtime_ns // 1000, "length": info.size}


def _walk(allowed_effort: int, folders: Iterator[dict]) -> Iterator[dict]:
    """Yield the files under ``folders`` and any unvisited subfolders. Input folders are listed even over budget."""
    open_folder, cost = functools.cache(Folder), 0
    for start_folder in folders:
        queue = collections.deque([start_folder])
        while queue and (cost < allowed_effort or queue[0] is start_folder):
            folder = queue.popleft()
            cost += LISTING_COST_PER_FOLDER
            for info in open_folder(folder["location"]).children(folder["path"]):
                entry = folder | {
                    "path": posixpath.join(folder["path"], info.base_name)
                }
                cost = cost + 1
                if info.is_file:
                    yield entry | _get_file_version(info)
                elif cost < allowed_effort:
                    queue.append(entry)
                else:
                    yield entry
        yield from queue


def list_files(
    spark: SparkSession, roots: Sequence[str], store: Store | None = None
) -> DataFrame:
    """Return root, path, modification_time and length of every file under ``roots``, including hidden and empty files.

    A small tree takes one job. For a large tree, each job repartitions and lists the folders the previous job deferred.
    """
    store = store or functools.partial(materialize, purpose="listing")
    folder_schema = "root string, location string, path string"
    locations = [storage.qualify(spark, root) for root in roots]
    folders_df = create_small_dataframe(
        spark, folder_schema, root=list(roots), location=locations, path=""
    )
    n_folders = len(roots)
    walk = functools.partial(_walk, LISTING_EFFORT)
    is_folder = F.col("length").isNull()
    level_dfs = []
    while n_folders:
        n_tasks = max(
            min(n_folders, spark.sparkContext.defaultParallelism),
            n_folders // FOLDERS_PER_TASK,
        )
        repartitioned_df = (
            folders_df.repartition(n_tasks) if n_tasks > 1 else folders_df.coalesce(1)
        )
        observation = Observation()
        entries_df = runtime.map_records(
            repartitioned_df, walk, f"{folder_schema}, {VERSION_FIELDS}"
        )
        level_dfs.append(
            store(entries_df.observe(observation, F.count_if(is_folder).alias("n")))
        )
        folders_df = level_dfs[-1].where(is_folder).select("root", "location", "path")
        n_folders = observation.get["n"]
    return (
        functools.reduce(DataFrame.union, level_dfs).where(~is_folder).drop("location")
    )


def count_files(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Return ``root`` and ``n_files`` for each root, counting files recursively regardless of name or size."""
    roots_df = create_small_dataframe(spark, "root string", root=list(roots))
    files_df = list_files(spark, roots).unionByName(roots_df, allowMissingColumns=True)
    return files_df.groupBy("root").agg(F.count("length").alias("n_files"))


def look_up_files(paths_df: DataFrame, root: str) -> DataFrame:
    """Return path, modification_time and length of the files in ``paths_df`` that exist, without listing the tree."""
    location = storage.qualify(paths_df.sparkSession, root)

    def stat_files(files: Iterator[dict]) -> Iterator[dict]:
        folder = Folder(location)
        for file in files:
            if (info := folder.info(file["path"])).is_file:
                yield file | _get_file_version(info)

    return runtime.map_records(
        paths_df.select("path"), stat_files, f"path string, {VERSION_FIELDS}"
    )
