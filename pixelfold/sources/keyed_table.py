"""Merge-on-read Parquet table that supports upserts without a full rewrite."""

from __future__ import annotations

import bisect
import itertools
import json
import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixelfold import storage
from pixelfold.batches import create_small_dataframe
from pixelfold.sources.tables import observe_row_count, write_parquet

MAX_PARTS = 8
KEPT_VERSIONS = 8


class KeyedTable:
    """A table with one row per key, stored as Parquet parts where later parts override earlier ones.

    An upsert writes only the incoming rows, then publishes a versioned commit file listing the current parts. Upserts
    are therefore atomic and idempotent: a job that fails at any point leaves either the old version or the new one.
    Parts are immutable, so a DataFrame from :meth:`read` is a snapshot of the version it was created from. Parts
    written by this instance and later replaced by compaction are deleted after ``KEPT_VERSIONS`` commits.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.location = location
        self._schema = schema
        self._fields = StructType.fromDDL(schema).fields
        self._keys = list(keys)
        self._own_parts: dict[str, storage.TemporaryFolder] = {}
        self._last_uses: dict[str, int] = {}

    @property
    def version(self) -> int:
        """The current table version, equal to the number of commits."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._commit(version))

        # Versions are contiguous, so exponential search finds the latest without listing a stream's many commit files.
        upper_bound = next(
            2**power for power in itertools.count() if is_missing(2**power)
        )
        return bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def read(self) -> DataFrame:
        parts = self._parts(self.version)
        if not parts:
            return create_small_dataframe(self.spark, self._schema)
        return self._overlay(parts).where(~F.col("deleted")).drop("deleted")

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return rows whose keys are in ``keys_df``. If it is a small stored table, this needs a scan but no shuffle."""
        return self.read().join(keys_df.select(self._keys), self._keys, "left_semi")

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert or replace rows and return them as stored. ``df`` must have at most one row per key.

        A row whose optional ``deleted`` column is true is a tombstone that deletes its key.
        """
        version, part = self.version, self._write_part(df)
        if part["n_rows"]:
            self._publish(version + 1, self._compacted([*self._parts(version), part]))
        return self._read_part(part)

    def insert(self, df: DataFrame) -> DataFrame:
        """Like :meth:`upsert`, for keys never stored before. Rows are appended to the base part and need no merge."""
        version, part = self.version, self._write_part(df)
        if part["n_rows"]:
            base_part, *delta_parts = self._parts(version) or [
                {"folders": [], "n_rows": 0}
            ]
            self._publish(
                version + 1,
                [{name: base_part[name] + part[name] for name in part}, *delta_parts],
            )
        return self._read_part(part)

    def unused_parts(self) -> list[str]:
        """Return folders the current version does not reference, for a retention job to delete while no writer runs."""
        referenced = {
            name for part in self._parts(self.version) for name in part["folders"]
        }
        return [
            self._folder(name)
            for name in storage.list_names(self.spark, self._folder())
            if name not in referenced
        ]

    def _folder(self, name: str = "") -> str:
        return storage.join(self.location, "parts", name)

    def _commit(self, version: int) -> str:
        return storage.join(self.location, "commits", f"{version:010d}.json")

    def _parts(self, version: int) -> list[dict]:
        return (
            json.loads(storage.read_bytes(self.spark, self._commit(version)))
            if version
            else []
        )

    def _publish(self, version: int, parts: list[dict]) -> None:
        storage.publish_bytes(
            self.spark, self._commit(version), json.dumps(parts).encode()
        )
        self._last_uses |= {
            name: version
            for part in parts
            for name in part["folders"]
            if name in self._own_parts
        }
        for name in [
            name
            for name, last_used in self._last_uses.items()
            if last_used <= version - KEPT_VERSIONS
        ]:
            del self._last_uses[name]
            self._own_parts.pop(name).remove()

    def _read_part(self, part: dict) -> DataFrame:
        folders = (storage.escape_glob(self._folder(name)) for name in part["folders"])
        return self.spark.read.schema(f"{self._schema}, deleted boolean").parquet(
            *folders
        )

    def _write_part(self, df: DataFrame) -> dict:
        deleted = F.col("deleted") if "deleted" in df.columns else F.lit(False)
        columns = (F.col(field.name).cast(field.dataType) for field in self._fields)
        df, observation = observe_row_count(
            df.select(*columns, deleted.alias("deleted"))
        )
        folder = storage.TemporaryFolder(self.spark, self._folder(), "part")
        name = posixpath.basename(folder.location)
        write_parquet(df, folder.location)
        self._own_parts[name], self._last_uses[name] = folder, self.version + 1
        return {"folders": [name], "n_rows": observation.get["n_rows"]}

    def _overlay(self, parts: list[dict]) -> DataFrame:
        """Return the latest row per key. The base part is the largest and is only filtered, to avoid shuffling it."""
        base_df, *delta_dfs = map(self._read_part, parts)
        if not delta_dfs:
            return base_df
        numbered_dfs = (
            df.withColumn("_part_no", F.lit(part_no))
            for part_no, df in enumerate(delta_dfs)
        )
        changes_df = reduce(DataFrame.unionByName, numbered_dfs)
        unchanged_df = base_df.join(
            changes_df.select(self._keys), self._keys, "left_anti"
        )
        if len(delta_dfs) > 1:
            latest_part_no = F.max("_part_no").over(Window.partitionBy(self._keys))
            changes_df = changes_df.withColumn("_newest", latest_part_no).where(
                F.col("_part_no") == F.col("_newest")
            )
        return changes_df.select(base_df.columns).unionByName(unchanged_df)

    def _compacted(self, parts: list[dict]) -> list[dict]:
        """Compact the newest parts once there are more than ``MAX_PARTS``.

        A large part is rewritten only when the later parts together have at least half as many rows.
        """
        if len(parts) <= MAX_PARTS:
            return parts
        start = MAX_PARTS // 2
        while start and parts[start - 1]["n_rows"] <= 2 * sum(
            part["n_rows"] for part in parts[start:]
        ):
            start -= 1
        merged_df = self._overlay(parts[start:])
        return [
            *parts[:start],
            self._write_part(
                merged_df if start else merged_df.where(~F.col("deleted"))
            ),
        ]
