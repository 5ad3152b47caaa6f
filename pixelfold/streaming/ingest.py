"""Streaming ingestion jobs that unpack archives and extract image features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.functions import paths
from pixelfold.operators.dataset import with_label
from pixelfold.operators.inference import embed_files
from pixelfold.plans import staging, sync
from pixelfold.sources.archives import DATASET_FOLDERS
from pixelfold.sources.keyed_table import KeyedTable
from pixelfold.sources.networks import Network
from pixelfold.sources.tables import scratch_tables
from pixelfold.streaming.base import StreamingJob


class ArchiveIngest(StreamingJob):
    """Unpacks a stream of archives under ``destination``. Late-arriving archives never overwrite newer files."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        destination: str,
        folders: tuple[str, ...] = DATASET_FOLDERS,
    ):
        super().__init__(spark, folder)
        self._destination = destination
        self._folders = folders
        self.manifest = KeyedTable(
            spark, self.outputs.manifest, staging.MANIFEST_SCHEMA, ["location"]
        )
        quarantine_location = self.outputs.quarantine("archives")
        self.quarantine = KeyedTable(
            spark, quarantine_location, staging.REJECTS_SCHEMA, ["archive", "entry_no"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Commit the manifest last so that a replayed batch rewrites any partial output.
        with scratch_tables(self.spark, "staging") as store:
            written_df, rejected_df = staging.unpack(
                batch_df, self._destination, self._folders, store, self.manifest
            )
            self.quarantine.upsert(rejected_df)
            self.manifest.upsert(written_df)

    def result(self) -> DataFrame:
        return self.manifest.read()


class FeatureIngest(StreamingJob):
    """Maintains features for the latest upload of each image path under ``image_folder``.

    An undecodable upload is stored as a row without features, so a late-arriving older version cannot replace it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, network: Network, image_folder: str = ""
    ):
        super().__init__(spark, folder)
        self._network = network
        self._image_folder = image_folder
        upload_schema = "path string, label string, upload_id bigint, modification_time timestamp, problem string"
        self.features = KeyedTable(
            spark,
            self.outputs.features,
            f"{upload_schema}, features array<float>",
            ["path"],
        )
        self.quarantine = KeyedTable(
            spark, self.outputs.quarantine("uploads"), upload_schema, ["upload_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(
            paths.is_under("path", self._image_folder) & paths.is_image_name("path")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        version = F.struct(*sync.UPLOAD_ORDER)
        existing_df = self.features.look_up(batch_df).select(
            F.col("path").alias("held_path"), version.alias("held_version")
        )
        is_stale = (F.col("path") == F.col("held_path")) & (
            version <= F.col("held_version")
        )
        with scratch_tables(self.spark, "uploads") as store:
            updates_df = store(
                sync.latest_uploads(batch_df).join(existing_df, is_stale, "left_anti")
            )
            embedded_df = store(
                embed_files(with_label(runtime.spread(updates_df)), self._network)
            )
            self.quarantine.upsert(embedded_df.where(F.col("problem").isNotNull()))
            self.features.upsert(embedded_df)

    def result(self) -> DataFrame:
        return (
            self.features.read()
            .where(F.col("problem").isNull())
            .select("path", "label", "upload_id", "features")
        )
