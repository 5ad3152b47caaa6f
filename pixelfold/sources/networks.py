"""Frozen networks: a pretrained model in an ONNX file, or a small one stored as a table of layers."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold import runtime, storage
from pixelfold.functions.pixels import INPUT_SIZE, UNIT_RANGE, Normalization, Size
from pixelfold.sources import onnx_graph
from pixelfold.sources.tables import LAYERS_SCHEMA, read_parquet

NO_POOLING_MESSAGE = (
    "the model does not end in a global pooling; name the layer to take as features"
)


class Network(Protocol):
    """Model interface for feature extraction. Any picklable object with these members is supported."""

    input_size: Size
    dtype: type
    normalization: Normalization

    @property
    def nbytes(self) -> int:
        """In-memory size in bytes, checked before the network is broadcast."""

    @property
    def fingerprint(self) -> str:
        """An identifier shared by networks that produce identical features."""

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        """Return one output, of any shape, per height x width x RGB tensor of normalised ``dtype`` values."""


def output_width(network: Network) -> int:
    """Return the number of output values per image."""
    return network(np.zeros((1, *network.input_size, 3), network.dtype)).size


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


ACTIVATIONS = {
    "linear": lambda x: x,
    "relu6": lambda x: np.clip(x, 0, 6, out=x),
    "softmax": softmax,
}


@dataclass(frozen=True)
class Layer:
    """A convolution whose stride equals its kernel size, a global average pooling (``pool``), or a dense layer."""

    name: str
    kind: str
    kernel: int
    activation: str
    weights: np.ndarray
    bias: np.ndarray

    def __post_init__(self):
        if (
            self.kind not in ("conv", "pool", "dense")
            or self.activation not in ACTIVATIONS
        ):
            raise ValueError(
                f"layer {self.name} is of an unknown type: {self.kind} with {self.activation}"
            )

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        if self.kind == "pool":
            return ACTIVATIONS[self.activation](
                inputs.reshape(-1, inputs.shape[-1]).mean(axis=0)
            )
        if self.kind == "conv":
            inputs = self._patches(inputs)
        outputs = inputs.reshape(-1, inputs.shape[-1]) @ self.weights
        outputs += self.bias
        return ACTIVATIONS[self.activation](outputs).reshape(*inputs.shape[:-1], -1)

    def _patches(self, inputs: np.ndarray) -> np.ndarray:
        kernel_size = self.kernel
        n_rows = inputs.shape[0] // kernel_size
        n_cols = inputs.shape[1] // kernel_size
        patches = inputs[: n_rows * kernel_size, : n_cols * kernel_size].reshape(
            n_rows, kernel_size, n_cols, -1
        )
        return patches.swapaxes(1, 2).reshape(n_rows, n_cols, -1)


@dataclass(frozen=True)
class LayerNetwork:
    """A sequential network. Images are processed one at a time, so results are bit-identical regardless of batching."""

    layers: tuple[Layer, ...]
    input_size: Size = INPUT_SIZE
    dtype: type = np.float32
    normalization = UNIT_RANGE

    @classmethod
    def from_table(cls, layers_df: DataFrame, dtype: type = np.float32) -> LayerNetwork:
        """Load a network from a table of layers, after checking that it is small enough to broadcast."""
        n_params = layers_df.agg(
            F.sum(F.array_size("weights") + F.array_size("bias"))
        ).first()[0]
        if n_params is None:
            raise ValueError("the network has no layers")
        runtime.check_broadcast_size(n_params * np.dtype(dtype).itemsize, "the network")
        layers_pdf = layers_df.toArrow().sort_by("layer_no").to_pandas()

        def build_layer(row) -> Layer:
            weights = row.weights.astype(dtype).reshape(-1, row.out_channels)
            return Layer(
                row.layer_name,
                row.kind,
                row.kernel,
                row.activation,
                weights,
                row.bias.astype(dtype),
            )

        return cls(
            tuple(build_layer(row) for row in layers_pdf.itertuples()), dtype=dtype
        )

    def cut_after(self, layer_name: str) -> LayerNetwork:
        """Return the network up to and including the named layer."""
        names = [layer.name for layer in self.layers]
        if layer_name not in names:
            raise ValueError(
                f"unknown layer {layer_name!r}; the network has {', '.join(names)}"
            )
        return replace(self, layers=self.layers[: names.index(layer_name) + 1])

    def without_classifier(self) -> LayerNetwork:
        """Return the network without its last layer, so it outputs features rather than class probabilities."""
        return replace(self, layers=self.layers[:-1])

    @property
    def weight_arrays(self) -> list[np.ndarray]:
        return [
            array
            for layer in self.layers
            for array in (layer.weights, layer.bias)
            if array.size
        ]

    @property
    def nbytes(self) -> int:
        return sum(array.nbytes for array in self.weight_arrays)

    @property
    def fingerprint(self) -> str:
        architecture = [
            self.input_size,
            *((layer.kind, layer.kernel, layer.activation) for layer in self.layers),
        ]
        return hashlib.sha256(
            repr(architecture).encode()
            + b"".join(map(np.ndarray.tobytes, self.weight_arrays))
        ).hexdigest()

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                functools.reduce(lambda x, layer: layer(x), self.layers, image)
                for image in batch
            ]
        )

    def __str__(self) -> str:
        return f"network with {output_width(self)} outputs and {len(self.weight_arrays)} weight arrays"


@dataclass
class OnnxNetwork:
    """A pretrained model run by ONNX Runtime on images preprocessed with its training ``normalization``.

    ``output`` names the feature tensor. It defaults to the final global pooling, which drops any classifier head; a
    model without one is rejected. The channels-first or channels-last layout is inferred from the model's input shape.
    """

    model: bytes
    output: str | None = None
    normalization: Normalization = UNIT_RANGE
    input_size: Size = INPUT_SIZE
    dtype = np.float32

    @property
    def nbytes(self) -> int:
        return len(self.model)

    @property
    def fingerprint(self) -> str:
        preprocessing = [
            float(value)
            for value in (
                *self.normalization.mean,
                *self.normalization.std,
                *self.input_size,
            )
        ]
        return hashlib.sha256(
            repr((self.output, preprocessing)).encode() + self.model
        ).hexdigest()

    @functools.cached_property
    def _session_and_output(self) -> tuple:
        session = _open_session(self.model, "the file is no usable ONNX model")
        model_inputs = session.get_inputs()
        output_names = [model_output.name for model_output in session.get_outputs()]
        if len(model_inputs) != 1 or len(model_inputs[0].shape) != 4:
            raise ValueError("the model must have one input, a batch of pictures")
        output = self.output or onnx_graph.find_final_pooling(
            self.model, model_inputs[0].name, output_names[0]
        )
        if output is None:
            raise ValueError(NO_POOLING_MESSAGE)
        if output not in output_names:
            error_message = f"unknown layer {output!r}: the model has no such tensor"
            session = _open_session(
                onnx_graph.with_output(self.model, output), error_message
            )
        return session, output

    def __reduce__(self):
        return type(self), (
            self.model,
            self.output,
            self.normalization,
            self.input_size,
        )

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        session, output = self._session_and_output
        model_input = session.get_inputs()[0]
        if model_input.shape[1] == 3:
            batch = np.ascontiguousarray(batch.transpose(0, 3, 1, 2))
        shape_matches = all(
            dim == actual or not isinstance(dim, int)
            for dim, actual in zip(model_input.shape[1:], batch.shape[1:])
        )
        if not shape_matches or model_input.type != "tensor(float)":
            raise ValueError(
                f"the model takes {model_input.type} of shape {model_input.shape}, not floats of {batch.shape}"
            )
        sub_batches = (
            np.split(batch, len(batch)) if model_input.shape[0] == 1 else [batch]
        )
        features = np.concatenate(
            [
                session.run([output], {model_input.name: sub_batch})[0]
                for sub_batch in sub_batches
            ]
        )
        if self.output is None and np.squeeze(features[0]).ndim > 1:
            raise ValueError(NO_POOLING_MESSAGE)
        return features

    def __str__(self) -> str:
        return (
            f"ONNX network with {output_width(self)} outputs and {self.nbytes:,} bytes"
        )


def _open_session(model: bytes, error_message: str):
    import onnxruntime

    # Use a single thread because Spark already runs one task per core.
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    try:
        return onnxruntime.InferenceSession(model, options)
    except Exception as error:
        raise ValueError(f"{error_message} ({error})") from error


def load_network(
    spark: SparkSession,
    location: str,
    layer: str | None = None,
    normalization: Normalization = UNIT_RANGE,
) -> Network:
    """Load a feature extractor from an ``.onnx`` file or a Parquet table of layers.

    The network is truncated after ``layer``, or before its classifier by default. A network loaded from a table
    always expects inputs in [-1, 1].
    """
    if location.endswith(".onnx"):
        runtime.check_broadcast_size(storage.file_size(spark, location), location)
        return OnnxNetwork(storage.read_bytes(spark, location), layer, normalization)
    if normalization != UNIT_RANGE:
        raise ValueError("a table of layers takes no other normalisation")
    network = LayerNetwork.from_table(read_parquet(spark, location, LAYERS_SCHEMA))
    return network.without_classifier() if layer is None else network.cut_after(layer)


def get_network_loaders(models_df: DataFrame) -> dict[str, Callable[[], OnnxNetwork]]:
    """Return a lazy loader per row of model_name, content, channel_mean and channel_std, keyed and sorted by name."""

    def load(name: str, size: int) -> OnnxNetwork:
        runtime.check_broadcast_size(size, f"the model {name}")
        row = models_df.where(F.col("model_name") == name).first()
        return OnnxNetwork(
            bytes(row.content),
            None,
            Normalization(tuple(row.channel_mean), tuple(row.channel_std)),
        )

    sizes = sorted(models_df.select("model_name", F.octet_length("content")).collect())
    return {name: functools.partial(load, name, size) for name, size in sizes}
