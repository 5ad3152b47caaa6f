"""Save and load fitted models as ``.npz`` files: portable named NumPy arrays with no pickled code."""

from __future__ import annotations

import dataclasses
import io
import typing
from typing import Any, TypeVar

import numpy as np
from pyspark.sql import SparkSession

from pixelfold import storage

Model = TypeVar("Model")


def _model_to_arrays(model: Any, prefix: str = "") -> dict[str, Any]:
    arrays = {}
    for field in dataclasses.fields(model):
        name = prefix + field.name
        value = getattr(model, field.name)
        arrays |= (
            _model_to_arrays(value, f"{name}.")
            if dataclasses.is_dataclass(value)
            else {name: value}
        )
    return arrays


def _model_from_arrays(model_cls: type[Model], arrays: Any, prefix: str = "") -> Model:
    def load_field(name: str, field_type: type) -> Any:
        if dataclasses.is_dataclass(field_type):
            return _model_from_arrays(field_type, arrays, f"{name}.")
        return arrays[name] if field_type is np.ndarray else arrays[name].item()

    return model_cls(
        **{
            name: load_field(prefix + name, hint)
            for name, hint in typing.get_type_hints(model_cls).items()
        }
    )


def to_bytes(model: Any) -> bytes:
    """Serialise a dataclass whose fields are arrays, numbers, strings or nested dataclasses of these types."""
    buffer = io.BytesIO()
    np.savez(buffer, **_model_to_arrays(model))
    return buffer.getvalue()


def save_model(spark: SparkSession, model: Any, location: str) -> None:
    storage.write_bytes(spark, location, to_bytes(model))


def load_model(spark: SparkSession, model_cls: type[Model], location: str) -> Model:
    """Load an instance of the dataclass ``model_cls``, bit-identical to the saved model."""
    with np.load(io.BytesIO(storage.read_bytes(spark, location))) as arrays:
        return _model_from_arrays(model_cls, arrays)
