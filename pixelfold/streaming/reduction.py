"""Streaming jobs that fit and apply dimensionality reduction as feature rows arrive."""

from __future__ import annotations

from typing import Generic

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pixelfold import storage
from pixelfold.batches import create_small_dataframe
from pixelfold.operators.pca import N_COMPONENTS, Moments, Reducer, aggregate_moments
from pixelfold.operators.scaling import Scaler, fit_scaler, statistics_table
from pixelfold.operators.validation import filter_valid_rows
from pixelfold.plans.reduction import apply_reducer
from pixelfold.sources import model_files
from pixelfold.sources.model_files import Model
from pixelfold.sources.tables import REDUCED_SCHEMA, read_parquet
from pixelfold.streaming.base import StreamingJob

# A replayed batch needs the previous model, and a reader may still be loading an older one.
MAX_RETAINED_MODELS = 5


class ModelHistory(Generic[Model]):
    """Stores models in a folder, versioned by batch id. The highest batch id is the current model."""

    def __init__(self, spark: SparkSession, folder: str, kind: type[Model]):
        self._spark = spark
        self._folder = folder
        self._kind = kind
        self._files = storage.RollingFiles(spark, MAX_RETAINED_MODELS)

    def latest(self, before: int | None = None) -> Model | None:
        """Return the latest model, or ``None``. If ``before`` is given, consider only lower batch ids."""
        names = storage.list_names(self._spark, self._folder)
        names = [name for name in names if before is None or name < self._name(before)]
        return (
            model_files.load_model(
                self._spark, self._kind, storage.join(self._folder, names[-1])
            )
            if names
            else None
        )

    def publish(self, batch_id: int, model: Model) -> None:
        """Save the model for a batch, unless a previous attempt already saved it."""
        location = storage.join(self._folder, self._name(batch_id))
        if not storage.exists(self._spark, location):
            self._files.publish(location, model_files.to_bytes(model))

    @staticmethod
    def _name(batch_id: int) -> str:
        return f"{batch_id:010d}.npz"


class RunningScaler(StreamingJob):
    """Publishes each dimension's mean, standard deviation and range over all valid rows so far, after each batch."""

    def __init__(self, spark: SparkSession, folder: str, width: int):
        super().__init__(spark, folder)
        self._width = width
        self.scalers = ModelHistory(spark, self.location("Scalers"), Scaler)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_rows(stream_df.select("features"), "features", self._width)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_scaler := fit_scaler(batch_df):
            prev_scaler = self.scalers.latest(before=batch_id)
            self.scalers.publish(
                batch_id,
                (
                    Scaler.merge([prev_scaler, batch_scaler])
                    if prev_scaler
                    else batch_scaler
                ),
            )

    def result(self) -> DataFrame:
        return statistics_table(self.spark, self.scalers.latest())


class RunningReducer(StreamingJob):
    """Publishes a scaler and PCA components fitted to all valid rows so far, retaining only the rows' moments."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        width: int,
        n_components: int = N_COMPONENTS,
    ):
        super().__init__(spark, folder)
        self._width = width
        self._n_components = n_components
        self._moments = ModelHistory(spark, self.location("Moments"), Moments)
        self.reducers = ModelHistory(spark, self.location("Reducers"), Reducer)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_rows(stream_df.select("features"), "features", self._width)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if moments := aggregate_moments(
            batch_df, earlier=self._moments.latest(before=batch_id)
        ):
            self._moments.publish(batch_id, moments)
            if moments.scaler.count > 1:
                self.reducers.publish(
                    batch_id, Reducer.from_moments(moments, self._n_components)
                )

    def result(self) -> DataFrame:
        """Return the latest model's eigenvalues and cumulative explained variance ratios; empty if no model exists."""
        schema = "component int, n_images bigint, eigenvalue double, cumulative double"
        reducer = self.reducers.latest()
        if reducer is None:
            return create_small_dataframe(self.spark, schema)
        return create_small_dataframe(
            self.spark,
            schema,
            component=np.arange(reducer.n_components),
            n_images=reducer.scaler.count,
            eigenvalue=reducer.eigenvalues,
            cumulative=reducer.cumulative_ratios,
        )


class Projection(StreamingJob):
    """Projects incoming rows with the reducer saved at ``model`` and appends them to a Parquet table.

    Each batch is written to its own partition, so a replay overwrites it instead of creating duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str, model: str):
        super().__init__(spark, folder)
        self._reducer = model_files.load_model(spark, Reducer, model)
        storage.make_folder(spark, self.outputs.reduced)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        tables = self.outputs.reduced, self.outputs.quarantine("features")
        apply_reducer(
            batch_df,
            self._reducer,
            *(storage.join(table, f"batch={batch_id}") for table in tables),
        )

    def result(self) -> DataFrame:
        return read_parquet(self.spark, self.outputs.reduced, REDUCED_SCHEMA).drop(
            "batch"
        )
