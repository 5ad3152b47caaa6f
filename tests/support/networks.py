"""Tiny neural networks with synthetic weights."""

import numpy as np

from pixelfold.sources.networks import LayerNetwork
from pixelfold.sources.onnx_graph import encode_protobuf_field as field
from tests.support import brute_force
from tests.support.tables import make_df, to_arrow


def layer_rows(seed: int = 0) -> list[tuple]:
    """Return out-of-order rows for a convolution, a six-feature pooling layer and a classifier."""
    rng = np.random.default_rng(seed)
    return [
        (
            "classifier",
            30,
            "dense",
            1,
            6,
            8,
            "softmax",
            rng.normal(size=48).tolist(),
            [0.0] * 8,
        ),
        (
            "stem",
            10,
            "conv",
            4,
            3,
            6,
            "relu6",
            rng.normal(size=288).tolist(),
            rng.normal(size=6).tolist(),
        ),
        ("pooling", 20, "pool", 0, 6, 6, "linear", [], []),
    ]


def tiny_network(spark, seed: int = 0) -> LayerNetwork:
    return LayerNetwork.from_table(make_df(spark, "network_layers", layer_rows(seed)))


def expected_features(pixels: np.ndarray) -> np.ndarray:
    layers = brute_force.load_layers(
        to_arrow("network_layers", layer_rows()).to_pylist()
    )
    return brute_force.forward(layers, brute_force.to_rgb(pixels))["pooling"]


def mean_colour_model(
    input_shape: tuple[int | None, ...], axes: tuple[int, ...], gate: bool = False
) -> bytes:
    """Build an ONNX model that outputs the softmax of the per-channel means (the intermediate tensor ``pooled``).

    If ``gate`` is true, the means only scale the input image, and softmax is applied to the scaled image.
    """
    axes_attribute = field(
        5, field(1, b"axes") + b"".join(field(8, axis) for axis in axes) + field(20, 7)
    )
    pooling = (
        field(1, b"image")
        + field(2, b"pooled")
        + field(4, b"ReduceMean")
        + axes_attribute
    )
    gated = (
        field(1, b"image") + field(1, b"pooled") + field(2, b"gated") + field(4, b"Mul")
    )
    flatten = (
        field(1, b"gated" if gate else b"pooled")
        + field(2, b"flat")
        + field(4, b"Flatten")
    )
    softmax = field(1, b"flat") + field(2, b"classes") + field(4, b"Softmax")
    shape = b"".join(
        field(1, field(1, size) if size else field(2, b"batch")) for size in input_shape
    )
    image = field(1, b"image") + field(2, field(1, field(1, 1) + field(2, shape)))
    nodes = b"".join(field(1, node) for node in (pooling, gated, flatten, softmax))
    graph = (
        nodes
        + field(2, b"mean colour")
        + field(11, image)
        + field(12, field(1, b"classes"))
    )
    return field(1, 8) + field(8, field(2, 13)) + field(7, graph)
