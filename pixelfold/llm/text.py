"""Vectorized tokenization of Arrow batches into NumPy arrays, avoiding per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text to process at a time. Intermediate arrays use roughly 20 times as much memory.
SLICE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Parts:
    """Dictionary-encoded words or lines of a batch. Text ``i`` maps to ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> Parts:
        encoded = lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text each part belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def where(self, distinct_mask: pa.BooleanArray) -> Parts:
        """Filter the parts using a boolean mask over the distinct values."""
        keep_mask = to_numpy(distinct_mask)[self.codes]
        if keep_mask.all():
            return self
        return Parts(
            self.distinct,
            self.codes[keep_mask],
            lengths_to_offsets(keep_mask)[self.bounds],
        )

    def total(self, weights: pa.Array | np.ndarray) -> np.ndarray:
        """Sum the weights of each text's parts, given one integer weight per distinct value."""
        return segment_sums(to_numpy(weights)[self.codes], self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct value."""
        values = to_numpy(self.distinct.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values)
        )


def split_words(texts: pa.Array) -> Parts:
    """Split texts into words on ASCII whitespace, dropping empty tokens."""
    words = Parts.of(pc.ascii_split_whitespace(texts))
    return words.where(pc.not_equal(words.distinct, ""))


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of at most ``max_bytes``. A text over the limit gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_keyed_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield size-limited (keys, texts) chunks from batches with an integer key column and a text column."""
    for batch in batches:
        keys, texts = batch.columns
        for chunk in slices(texts):
            yield keys[chunk].to_numpy(), texts[chunk]


def to_numpy(values: pa.Array | np.ndarray) -> np.ndarray:
    return (
        values
        if isinstance(values, np.ndarray)
        else values.to_numpy(zero_copy_only=False)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the integer values for each key."""
    order = np.argsort(keys)
    keys = keys[order]
    group_offsets = run_offsets(keys)
    return keys[group_offsets[:-1]], segment_sums(values[order], group_offsets)
