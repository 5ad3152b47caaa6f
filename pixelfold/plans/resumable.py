"""Feature extraction that checkpoints its progress and can resume after an interruption."""

from __future__ import annotations

import itertools
import time
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold import storage
from pixelfold.operators.inference import embed_files
from pixelfold.plans.extraction import Extraction, publish_features
from pixelfold.plans.outputs import Outputs
from pixelfold.reports import log_info
from pixelfold.sources.keyed_table import KeyedTable
from pixelfold.sources.networks import Network
from pixelfold.sources.tables import Store, scratch_tables
from pixelfold.sources.tree import FileTree, fetch_files

PROGRESS_SCHEMA = (
    "path string, label string, modification_time timestamp, length bigint, problem string, features array<float>, "
    "attempt int"
)


class ResumableExtraction:
    """Processes a file tree in at most ``n_slices`` equal-sized slices, committing the results of each.

    Progress is tracked per file version and per network, so a resumed run reads only unprocessed or modified files
    and never mixes features from different networks.
    """

    def __init__(
        self,
        spark: SparkSession,
        tree: FileTree,
        outputs: Outputs,
        network: Network,
        n_slices: int,
    ):
        self._spark = spark
        self._tree = tree
        self._outputs = outputs
        self._network = network
        self._n_slices = n_slices
        progress_path = storage.join(outputs.progress, network.fingerprint)
        self.progress = KeyedTable(spark, progress_path, PROGRESS_SCHEMA, ["path"])

    def steps(self) -> Iterator[DataFrame]:
        """Extract features for pending files, yielding the rows of each slice once they are durably committed."""
        with scratch_tables(self._spark, "listing") as store:
            yield from self._extract(self._tree.listing(self._spark, store), store)

    def finish(self) -> Extraction:
        """Process the remaining slices, then write the feature and quarantine tables for the files now in the tree."""
        start_time = time.monotonic()
        with scratch_tables(self._spark, "listing") as store:
            files_df = self._tree.listing(self._spark, store)
            log_info(
                f"this start extracted {sum(1 for _ in self._extract(files_df, store))} slices"
            )
            progress_df = self.progress.read()
            # Every listed file now has a progress row, so there are extra rows only if files were deleted.
            if progress_df.count() > files_df.count():
                progress_df = progress_df.join(
                    files_df.select("path"), "path", "left_semi"
                )
            return publish_features(progress_df, self._outputs, start_time)

    def _extract(self, files_df: DataFrame, store: Store) -> Iterator[DataFrame]:
        progress_df = self.progress.read()
        version = F.struct("modification_time", "length")
        joined_df = files_df.join(
            progress_df.select("path", version.alias("stored_version")), "path", "left"
        )
        pending_df = store(
            joined_df.where(~version.eqNullSafe(F.col("stored_version")))
        )
        attempt = 1 + (progress_df.agg(F.max("attempt")).first()[0] or 0)
        insert_only = pending_df.where(F.col("stored_version").isNotNull()).isEmpty()
        commit = self.progress.insert if insert_only else self.progress.upsert
        for slice_filter in self._slices(pending_df):
            fetched_df = fetch_files(
                pending_df.where(slice_filter).select(files_df.columns), self._tree.root
            )
            yield commit(
                embed_files(fetched_df, self._network).withColumn(
                    "attempt", F.lit(attempt)
                )
            )

    def _slices(self, pending_df: DataFrame) -> list[Column]:
        """Return predicates that partition the files by path hash, which spreads a large class across all slices."""
        path_hash = F.hash("path")
        quantiles = [(index + 1) / self._n_slices for index in range(self._n_slices)]
        upper_bounds = sorted(
            set(
                pending_df.agg(F.percentile_approx(path_hash, quantiles)).first()[0]
                or []
            )
        )
        return [
            (path_hash > start) & (path_hash <= end)
            for start, end in itertools.pairwise([-(2**32), *upper_bounds])
        ]
