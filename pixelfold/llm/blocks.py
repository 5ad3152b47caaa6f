"""Shuffle billions of small integer records as compressed blocks instead of rows.

Shuffling a row costs about 20 bytes, versus 3-4 for the same record once sorted, delta-encoded and compressed. Each
task buffers a few million records and emits one block per destination partition.
"""

from __future__ import annotations

import itertools
import operator
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard

from pixelfold.llm.text import lengths_to_offsets, run_offsets

BLOCK_FIELDS = "destination int, block binary"
RECORDS_PER_BATCH = 2**21

Columns = tuple[np.ndarray, ...]

_SCHEMA = pa.schema({"destination": pa.int32(), "block": pa.binary()})
_BLOCK_HEADER = struct.Struct("<qB")
_COLUMN_HEADER = struct.Struct("<qqB")


def pack(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Compress int64 columns into a block. Most effective with ascending keys and low-cardinality value columns."""
    arrays = [np.diff(keys, prepend=keys[0])]
    for column in values:
        encoded = pa.array(column, pa.int64()).dictionary_encode()
        arrays += [
            np.diff(encoded.dictionary.to_numpy(), prepend=0),
            encoded.indices.to_numpy(),
        ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    headers = [_BLOCK_HEADER.pack(keys[0], len(arrays))]
    body = []
    for array in arrays:
        min_value = array.min()
        residuals = (array.astype(np.int64) - min_value).astype("<u8")
        byte_width = (int(residuals.max()).bit_length() + 7) // 8
        headers.append(_COLUMN_HEADER.pack(len(array), min_value, byte_width))
        # Bytes of equal significance are similar, so flush after each byte plane to entropy-code it separately.
        for plane in residuals.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            body += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*headers, *body, compressor.flush()])


def unpack(block: bytes) -> Columns:
    first_key, n_arrays = _BLOCK_HEADER.unpack_from(block)
    body_start = _BLOCK_HEADER.size + n_arrays * _COLUMN_HEADER.size
    planes = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(block[body_start:]),
        np.uint8,
    )
    arrays = []
    for length, min_value, byte_width in _COLUMN_HEADER.iter_unpack(
        block[_BLOCK_HEADER.size : body_start]
    ):
        residuals = np.zeros((length, 8), np.uint8)
        for byte_index in range(byte_width):
            residuals[:, byte_index], planes = planes[:length], planes[length:]
        arrays.append(residuals.view("<i8").ravel() + min_value)
    values = (
        np.cumsum(deltas)[indices]
        for deltas, indices in zip(arrays[1::2], arrays[2::2])
    )
    return np.cumsum(arrays[0]) + first_key, *values


def unpack_blocks(blocks: Sequence[bytes]) -> Columns:
    """Unpack multiple blocks into preallocated columns to avoid holding two copies of the records in memory."""
    offsets = lengths_to_offsets(
        np.array(
            [
                _COLUMN_HEADER.unpack_from(block, _BLOCK_HEADER.size)[0]
                for block in blocks
            ]
        )
    )
    columns = np.empty((len(unpack(blocks[0])), offsets[-1]), np.int64)
    for block, (start, stop) in zip(blocks, itertools.pairwise(offsets)):
        columns[:, start:stop] = unpack(block)
    return tuple(columns)


def hash_partition(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Assign keys to partitions by multiplicative hashing, which avoids skew when ids share a common factor."""
    return ((keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> 32) % n_partitions).astype(
        np.int64
    )


def pack_by_destination(
    destinations: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Pack each run of consecutive records with the same destination into one ``BLOCK_FIELDS`` row."""
    offsets = run_offsets(destinations)
    blocks = [
        pack(*(column[start:stop] for column in columns))
        for start, stop in itertools.pairwise(offsets)
    ]
    return pa.RecordBatch.from_pydict(
        {"destination": destinations[offsets[:-1]], "block": blocks}, _SCHEMA
    )


def unpack_by_destination(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[Columns]]]:
    """Yield each destination with its records in bounded chunks. Input rows must be sorted by destination."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["destination"].to_pylist(), batch["block"])
    )
    for destination, group in itertools.groupby(rows, operator.itemgetter(0)):
        yield destination, coalesce_chunks(unpack(block.as_py()) for _, block in group)


def coalesce_chunks(chunks: Iterable[Columns]) -> Iterator[Columns]:
    """Concatenate consecutive chunks until they reach ``RECORDS_PER_BATCH`` records. The last may be smaller."""
    for batch in batch_by_size(chunks, lambda chunk: len(chunk[0])):
        yield tuple(np.concatenate(column) for column in zip(*batch))


def batch_by_size(
    chunks: Iterable, count_records: Callable[..., int]
) -> Iterator[list]:
    batch, n_records = [], 0
    for chunk in chunks:
        batch.append(chunk)
        n_records += count_records(chunk)
        if n_records >= RECORDS_PER_BATCH:
            yield batch
            batch, n_records = [], 0
    if batch:
        yield batch
