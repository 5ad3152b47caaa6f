"""Base class for streaming jobs: checkpointing, triggers and an idempotent ``foreachBatch`` sink."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pixelfold import runtime, storage
from pixelfold.plans.outputs import Outputs

# Late rows are never dropped, so no watermark bounds the state. Keep it on disk unless the session overrides this.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """Incrementally updates results under ``folder``. A new job on the same folder resumes from the checkpoint."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.outputs = Outputs(folder)
        # Ship the package now from the caller's session, not from the separate session that runs micro-batches.
        runtime.ship_package(spark)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to :meth:`store`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored results. Must be idempotent, as Spark may replay the last batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored results."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a batch every ``interval`` (e.g. ``"1 minute"``). If omitted, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        settings = runtime.WIDE_ROW_SETTINGS | ROCKSDB_STATE_SETTINGS
        if runtime.is_local_mode(self.spark):
            # Each partition commits a state store per batch, and Spark's default of 200 is sized for a cluster.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with runtime.default_settings(self.spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.location("Checkpoint")
            )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the results."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def location(self, name: str) -> str:
        return storage.join(self.outputs.root, name)
