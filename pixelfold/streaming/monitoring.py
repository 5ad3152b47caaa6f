"""Streaming aggregations of upload metrics and stored file counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.functions import paths
from pixelfold.operators.listings import LISTING_KEY, bucket_status
from pixelfold.sources.keyed_table import KeyedTable
from pixelfold.streaming.base import StreamingJob

PROGRESS_WINDOW = "1 hour"
LATE_AFTER_SECONDS = 3600
PROGRESS_SCHEMA = "window_start timestamp, dataset string, n_uploads bigint, n_failed bigint, n_late bigint, total_bytes bigint"


class UploadProgress(StreamingJob):
    """Counts uploads, failures, late arrivals and bytes per dataset folder and UTC hour of modification.

    Uploads are deduplicated however late they arrive. Only the id is kept in state, and content is never shuffled.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.progress = KeyedTable(
            spark, self.outputs.progress, PROGRESS_SCHEMA, ["window_start", "dataset"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("modification_time")
        metadata_df = stream_df.select(
            "upload_id",
            "modification_time",
            paths.get_segment("path", 1).alias("dataset"),
            (delay_micros > LATE_AFTER_SECONDS * 10**6).alias("late"),
            F.length("content").alias("length"),
        )
        return (
            metadata_df.dropDuplicates(["upload_id"])
            .groupBy(
                F.window("modification_time", PROGRESS_WINDOW)["start"].alias(
                    "window_start"
                ),
                "dataset",
            )
            .agg(
                F.count("*").alias("n_uploads"),
                F.count_if(F.col("length").isNull()).alias("n_failed"),
                F.count_if("late").alias("n_late"),
                F.coalesce(F.sum("length"), F.lit(0)).alias("total_bytes"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.progress.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.progress.read()


class BucketStatus(StreamingJob):
    """Maintains the latest and previous file count for each bucket. Listing rows may arrive out of order."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        sizes_schema = "bucket_name string, listed_at timestamp, n_files bigint"
        status_schema = f"{sizes_schema}, previous_files bigint, n_listings bigint"
        self.listing_sizes = KeyedTable(
            spark, self.location("Listings"), sizes_schema, LISTING_KEY
        )
        self.status = KeyedTable(
            spark, self.location("Status"), status_schema, ["bucket_name"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        objects_df = stream_df.select(*LISTING_KEY, "object_key").dropDuplicates()
        return objects_df.groupBy(LISTING_KEY).agg(F.count("*").alias("n_files"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df = self.listing_sizes.upsert(batch_df).select("bucket_name")
        self.status.upsert(
            bucket_status(
                self.listing_sizes.read().join(changed_df, "bucket_name", "left_semi")
            )
        )

    def result(self) -> DataFrame:
        return self.status.read()
