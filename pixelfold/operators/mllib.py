"""An MLlib ``Pipeline`` stage that replaces ``StandardScaler`` followed by ``PCA``."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from pixelfold import storage
from pixelfold.functions import vectors
from pixelfold.operators.pca import N_COMPONENTS, Reducer, fit_reducer
from pixelfold.sources.model_files import load_model, save_model

REDUCER_FILE = "reducer.npz"


class _ReductionParams(
    HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    k = Param(Params._dummy(), "k", "the number of components", TypeConverters.toInt)


class StandardizedPCA(Estimator, _ReductionParams):
    """Standardises an ML vector column and applies PCA. Fits in one pass, with deterministic component signs."""

    def __init__(
        self,
        k: int = N_COMPONENTS,
        inputCol: str = "features",
        outputCol: str = "pca_features",
    ):
        super().__init__()
        self._set(k=k, inputCol=inputCol, outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> StandardizedPCAModel:
        df = dataset.select(vector_to_array(self.getInputCol()).alias("features"))
        return self._copyValues(
            StandardizedPCAModel(
                fit_reducer(df, n_components=self.getOrDefault(self.k))
            )
        )


class StandardizedPCAModel(Model, _ReductionParams):
    """Model fitted by :class:`StandardizedPCA`. Exposes ``pc`` and ``explainedVariance`` like MLlib's ``PCAModel``."""

    def __init__(self, reducer: Reducer | None = None):
        super().__init__()
        self.reducer = reducer

    @property
    def pc(self) -> DenseMatrix:
        return DenseMatrix(
            self.reducer.scaler.width,
            self.reducer.n_components,
            self.reducer.components.ravel(),
        )

    @property
    def explainedVariance(self) -> DenseVector:
        return DenseVector(self.reducer.variance_ratios)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scores = vectors.apply_model(
            vector_to_array(self.getInputCol()), self.reducer, Reducer.project
        )
        return dataset.withColumn(self.getOutputCol(), array_to_vector(scores))

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(
            self.sparkSession, self.instance.reducer, storage.join(path, REDUCER_FILE)
        )


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> StandardizedPCAModel:
        model = super().load(path)
        model.reducer = load_model(
            self.sparkSession, Reducer, storage.join(path, REDUCER_FILE)
        )
        return model
