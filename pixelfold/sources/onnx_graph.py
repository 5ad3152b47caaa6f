"""Minimal ONNX graph parsing and editing, used to bypass a model's classifier head."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

# Field numbers in the ONNX protobuf schema.
MODEL_GRAPH = 7
GRAPH_NODE, GRAPH_OUTPUT = 1, 12
NODE_INPUT, NODE_OUTPUT, NODE_OPERATOR = 1, 2, 4
VALUE_NAME = 1
# Operators that exporters use for global pooling.
POOLINGS = ("GlobalAveragePool", "GlobalMaxPool", "AveragePool", "ReduceMean")


class Node(NamedTuple):
    operator: str
    inputs: list[str]
    outputs: list[str]


def encode_protobuf_field(number: int, value: bytes | int) -> bytes:
    """Encode one field in the Protocol Buffers wire format used by ONNX files."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, int):
        return encode_varint(number << 3) + encode_varint(value)
    return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value


def with_output(model: bytes, tensor_name: str) -> bytes:
    """Add a model output by appending its declaration. This works because protobuf merges concatenated messages."""
    name_field = encode_protobuf_field(VALUE_NAME, tensor_name.encode())
    return model + encode_protobuf_field(
        MODEL_GRAPH, encode_protobuf_field(GRAPH_OUTPUT, name_field)
    )


def find_final_pooling(model: bytes, input_name: str, output_name: str) -> str | None:
    """Return the name of the last pooled tensor on every data path from ``input_name`` to ``output_name``, or None.

    This excludes pooling nodes inside blocks, which the block's other branches bypass. The model must be valid.
    """
    nodes = [
        Node(
            _read_string_fields(node, NODE_OPERATOR)[0],
            _read_string_fields(node, NODE_INPUT),
            _read_string_fields(node, NODE_OUTPUT),
        )
        for graph in _iter_submessages(memoryview(model), MODEL_GRAPH)
        for node in _iter_submessages(graph, GRAPH_NODE)
    ]
    for pooling in (node for node in reversed(nodes) if node.operator in POOLINGS):
        reachable = {input_name}
        for node in nodes:
            if (
                node is not pooling
                and node.operator != "Shape"
                and not reachable.isdisjoint(node.inputs)
            ):
                reachable.update(filter(None, node.outputs))
        if output_name not in reachable:
            return pooling.outputs[0]
    return None


def _read_string_fields(message: memoryview, number: int) -> list[str]:
    return [str(value, "utf-8") for value in _iter_submessages(message, number)]


def _iter_submessages(message: memoryview, number: int) -> Iterator[memoryview]:
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        offset += 1
        return (
            byte
            if (byte := message[offset - 1]) < 128
            else byte & 127 | read_varint() << 7
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        value = {1: 8, 5: 4}.get(wire_type) or read_varint()
        if (field_number, wire_type) == (number, 2):
            yield message[offset : offset + value]
        offset += value if wire_type else 0
