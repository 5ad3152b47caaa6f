"""Pack examples into training sequences subject to three limits: tokens, segments and tokens included in the loss.

This is vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). Each step adds the piece that fits
and whose demand vector has the largest dot product with the remaining capacity, both normalised by the limits.
Each task packs its own examples from a bounded pool, so no shuffle is needed.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pixelfold import runtime
from pixelfold.batches import arrow_schema, to_batches
from pixelfold.llm import corpus
from pixelfold.llm.text import slices
from pixelfold.llm.tokenization import ID_TYPE, Encoder, Vocabulary

POOL_SIZE = 2048
# Every task ends with a partially filled sequence, so it needs this many documents to amortise the waste.
MIN_DOCUMENTS_PER_TASK = 1024
# Once all cores are busy, tasks grow to this size to improve the hit rate of the encoder's word cache.
DOCUMENTS_PER_TASK = 50_000
PIECE_FIELDS = (
    "sequence_id bigint, offset bigint, start bigint, length bigint, example_tokens bigint, loss_tokens bigint, "
    "ids binary, loss_mask binary"
)
SEQUENCE_FIELDS = "sequence_id bigint, input_ids array<int>, segment_ids array<int>, loss_mask array<boolean>"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one packed sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


class Piece(NamedTuple):
    """A contiguous slice of an example's token ids that fits in an empty sequence."""

    example: dict
    start: int
    length: int
    loss_tokens: int

    @property
    def ids(self) -> bytes:
        return self.example["ids"][
            self.start
            * ID_TYPE.itemsize : (self.start + self.length)
            * ID_TYPE.itemsize
        ]

    @property
    def loss_mask(self) -> bytes | None:
        return (
            self.example["loss_mask"]
            and self.example["loss_mask"][self.start : self.start + self.length]
        )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Tokenize documents and pack them as in :func:`pack`, with every token included in the loss.

    A null or empty text yields one piece containing only the end token. Duplicate rows and rows with a null id are
    packed like any other. Other columns are dropped.
    """
    broadcast_vocab = runtime.broadcast(vocabulary)
    fields = _with_piece_fields(docs.select("doc_id"))
    schema = arrow_schema(fields)

    # Encode and pack in the same worker, chunk by chunk, to avoid holding a whole batch's token ids in memory.
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = Encoder(broadcast_vocab.value)
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        ):
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
            ):
                yield {"doc_id": doc_id, "ids": ids, "loss_mask": None}

    n_docs = docs.count()
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        1, n_docs // DOCUMENTS_PER_TASK, min(n_cores, n_docs // MIN_DOCUMENTS_PER_TASK)
    )
    texts = docs.select("doc_id", corpus.sanitize_text()).coalesce(n_tasks)
    return runtime.map_batches(
        texts,
        lambda batches: to_batches(
            _assign_piece_offsets(encode_batches(batches), limits), schema
        ),
        fields,
    )


def pack(examples: DataFrame, limits: SequenceLimits = SequenceLimits()) -> DataFrame:
    """Pack examples into sequences and return one row per piece.

    Each row has the example's other columns, then ``PIECE_FIELDS``, which replace columns of the same name. ``start``
    is the piece's position in its example and ``offset`` its position in its sequence, contiguous from 0. An example is
    split only if it exceeds a limit on its own, and yields no rows if it has no ids. The output is deterministic for a
    given partitioning and row order.
    """
    return runtime.map_records(
        examples,
        functools.partial(_assign_piece_offsets, limits=limits),
        _with_piece_fields(examples),
    )


def pack_padded_sequences(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return the sequences of :func:`pack`, padded to ``limits.tokens``. Segment ids start at 1; 0 marks padding."""
    schema = arrow_schema(SEQUENCE_FIELDS)

    def to_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _enumerate_sequences(
            (row for batch in batches for row in batch.to_pylist()), limits
        )
        rows = (
            {"sequence_id": seq_id} | _pad_sequence(pieces, limits.tokens, pad_id)
            for seq_id, pieces in sequences
        )
        while chunk := list(itertools.islice(rows, 256)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return runtime.map_batches(
        examples.select("ids", "loss_mask"), to_sequences, SEQUENCE_FIELDS
    )


def split_example(example: dict, limits: SequenceLimits) -> Iterator[Piece]:
    """Split an example into the fewest pieces that each fit within the limits."""
    n_ids = len(example["ids"] or b"") // ID_TYPE.itemsize
    mask = example["loss_mask"]
    mask_cumsum = (
        mask and np.r_[0, np.cumsum(np.frombuffer(mask, np.uint8), dtype=np.int64)]
    )
    start = 0
    while start < n_ids:
        if mask:
            loss_stop = (
                int(
                    np.searchsorted(
                        mask_cumsum, mask_cumsum[start] + limits.loss_tokens, "right"
                    )
                )
                - 1
            )
            stop = min(start + limits.tokens, loss_stop)
            yield Piece(
                example,
                start,
                stop - start,
                int(mask_cumsum[stop] - mask_cumsum[start]),
            )
        else:
            stop = min(start + limits.tokens, start + limits.loss_tokens, n_ids)
            yield Piece(example, start, stop - start, stop - start)
        start = stop


def fill_sequences(
    pieces: Iterable[Piece], limits: SequenceLimits, pool_size: int = POOL_SIZE
) -> Iterator[list[Piece]]:
    """Greedily fill sequences from a pool that is refilled after each one. Ties go to the lowest slot index."""
    capacity = np.array(astuple(limits), np.float64)
    # Empty slots have a sentinel demand above capacity, so they are never selected.
    demands = np.tile(capacity[:, None] + 1, pool_size)
    pool: dict[int, Piece] = {}
    free_slots = list(reversed(range(pool_size)))
    pieces = iter(pieces)
    while True:
        for piece in itertools.islice(pieces, len(free_slots)):
            pool[slot := free_slots.pop()] = piece
            demands[:, slot] = piece.length, 1, piece.loss_tokens
        if not pool:
            return
        sequence, remaining = [], capacity.copy()
        while (fits := (demands <= remaining[:, None]).all(axis=0)).any():
            slot = int(((remaining / capacity**2) @ demands * fits).argmax())
            remaining -= demands[:, slot]
            demands[:, slot] = capacity + 1
            sequence.append(pool.pop(slot))
            free_slots.append(slot)
        yield sequence


def _with_piece_fields(examples: DataFrame) -> str:
    passthrough_fields = examples.drop(*arrow_schema(PIECE_FIELDS).names).schema.toDDL()
    return ", ".join(filter(None, [passthrough_fields, PIECE_FIELDS]))


def _assign_piece_offsets(
    examples: Iterator[dict], limits: SequenceLimits
) -> Iterator[dict]:
    for sequence_id, pieces in _enumerate_sequences(examples, limits):
        for piece, offset in zip(
            pieces, itertools.accumulate((piece.length for piece in pieces), initial=0)
        ):
            yield piece.example | {
                "sequence_id": sequence_id,
                "offset": offset,
                "start": piece.start,
                "length": piece.length,
                "example_tokens": len(piece.example["ids"]) // ID_TYPE.itemsize,
                "loss_tokens": piece.loss_tokens,
                "ids": piece.ids,
                "loss_mask": piece.loss_mask,
            }


def _enumerate_sequences(
    examples: Iterator[dict], limits: SequenceLimits
) -> Iterator[tuple[int, list[Piece]]]:
    pieces = (piece for example in examples for piece in split_example(example, limits))
    return enumerate(
        fill_sequences(pieces, limits), TaskContext.get().partitionId() << 32
    )


def _pad_sequence(
    pieces: list[Piece], length: int, pad_id: int
) -> dict[str, np.ndarray]:
    ids = np.full(length, pad_id, np.int32)
    segment_ids = np.zeros(length, np.int32)
    mask = np.zeros(length, bool)
    offset = 0
    for segment_id, piece in enumerate(pieces, 1):
        positions = slice(offset, offset := offset + piece.length)
        ids[positions], segment_ids[positions] = (
            np.frombuffer(piece.ids, ID_TYPE),
            segment_id,
        )
        mask[positions] = (
            np.frombuffer(piece.loss_mask, bool) if piece.loss_mask else True
        )
    return {"input_ids": ids, "segment_ids": segment_ids, "loss_mask": mask}
