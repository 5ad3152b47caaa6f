"""Compressed integer sequences with vectorised lookups that run directly on the encoded data."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from pixelfold.llm.text import lengths_to_offsets

# When many queries fall within a short range of a sequence, decode that range once with a sequential scan.
MIN_QUERIES_FOR_SCAN = 64
SCAN_STEPS_PER_QUERY = 8

# Lookup table from each byte value to the positions of its set bits, in ascending order.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).astype(np.uint8)


@dataclass(frozen=True)
class PackedIntegers:
    """Non-negative integers of ``width`` bits each (at most 56), bit-packed into 64-bit ``words``."""

    words: np.ndarray
    width: int

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> PackedIntegers:
        value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        return cls(
            _to_words(
                np.unpackbits(
                    value_bytes, axis=1, count=width, bitorder="little"
                ).ravel()
            ),
            width,
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(
            (self.words.nbytes - 7,), "<i8", self.words, strides=(1,)
        )
        bit_offsets = indices * self.width
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        )

    def stretch(self, start: int, stop: int) -> np.ndarray:
        """Decode the index range ``[start, stop)``. Every eighth value has the same bit offset within its byte."""
        values = np.zeros(stop - start, np.int64)
        for i in range(min(8, len(values)) if self.width else 0):
            strided, (byte, bit) = values[i::8], divmod(int(start + i) * self.width, 8)
            np.right_shift(
                np.ndarray(strided.shape, "<i8", self.words, byte, (self.width,)),
                bit,
                out=strided,
            )
        values &= (1 << self.width) - 1
        return values


@dataclass(frozen=True)
class EliasFano:
    """A sorted sequence encoded in about ``2 + log2(largest / length)`` bits per value (Elias, 1974; Fano, 1971).

    The low bits of the values are bit-packed. The high bits are unary-coded: the value at index ``i`` sets bit
    ``high + i`` of ``highs``, so the number of zeros before that bit equals ``high``.
    """

    lows: PackedIntegers
    highs: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        bit_positions = (values >> width) + np.arange(len(values))
        bits = np.zeros(bit_positions[-1] + 1, np.uint8)
        bits[bit_positions] = 1
        return cls(PackedIntegers.of(values, width), _to_words(bits))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        if len(indices) >= MIN_QUERIES_FOR_SCAN:
            start, stop = indices.min(), indices.max() + 1
            if stop - start <= SCAN_STEPS_PER_QUERY * len(indices):
                return self._walk(start, stop)[indices - start]
        return (self._bits(indices) - indices) << self.lows.width | self.lows[indices]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        if len(targets) >= MIN_QUERIES_FOR_SCAN:
            start, last = self._search(np.array([targets.min(), targets.max()]))[0]
            stop = min(last + 1, self._ones_before[-1])
            if 0 < stop - start <= SCAN_STEPS_PER_QUERY * len(targets):
                values = self._walk(start, stop)
                offsets = np.searchsorted(values, targets)
                return start + offsets, values.take(offsets, mode="clip") == targets
        return self._search(targets)

    def _bits(self, indices: np.ndarray) -> np.ndarray:
        """Return the position of the set bit in ``highs`` for the value at each index."""
        word_idx = np.searchsorted(self._ones_before, indices, "right") - 1
        return 64 * word_idx + _select_set_bit(
            self.highs[word_idx], indices - self._ones_before[word_idx]
        )

    def _walk(self, start: int, stop: int) -> np.ndarray:
        """Decode the index range ``[start, stop)`` with a sequential scan."""
        indices, (first_bit, last_bit) = np.arange(start, stop), self._bits(
            np.array([start, stop - 1])
        )
        bits = np.unpackbits(
            self.highs.view(np.uint8)[first_bit >> 3 : (last_bit >> 3) + 1],
            bitorder="little",
        )
        highs = (
            first_bit
            + np.flatnonzero(bits.view(bool)[first_bit & 7 :])[: len(indices)]
            - indices
        )
        return highs << self.lows.width | self.lows.stretch(start, stop)

    def _search(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        highs = targets >> self.lows.width
        lows = targets & (1 << self.lows.width) - 1
        starts = np.where(highs > 0, self._count_up_to(highs - 1), 0)
        ends = self._count_up_to(highs)
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(starts < ends)
        while len(active):
            start, end = starts[active], ends[active]
            middle = (start + end) >> 1
            difference = self.lows[middle] - lows[active]
            starts[active] = start = np.where(difference < 0, middle + 1, start)
            ends[active] = end = np.where(difference < 0, end, middle)
            is_match[active[difference == 0]] = True
            active = active[start < end]
        return starts, is_match

    def _count_up_to(self, highs: np.ndarray) -> np.ndarray:
        """Count the values whose high bits are <= ``highs``, i.e. the set bits before the zero of that rank."""
        zeros = np.clip(highs, 0, self._zeros_before[-1] - 1)
        word_idx = np.searchsorted(self._zeros_before, zeros, "right") - 1
        return (
            64 * word_idx
            + _select_set_bit(
                ~self.highs[word_idx], zeros - self._zeros_before[word_idx]
            )
            - zeros
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.highs))

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 64 * np.arange(len(self.highs) + 1) - self._ones_before


def _to_words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, padded with one trailing zero word."""
    packed_bytes = np.packbits(bits, bitorder="little")
    return np.pad(packed_bytes, (0, 8 + -len(packed_bytes) % 8)).view("<u8")


def _select_set_bit(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with the given zero-based rank in each word."""
    ranks = ranks.astype(np.uint8)
    bit_offsets = np.zeros(len(words), np.uint8)
    for half_width in (32, 16, 8):
        lower_popcount = np.bitwise_count(words >> bit_offsets & (1 << half_width) - 1)
        in_upper_half = (ranks >= lower_popcount).view(np.uint8)
        ranks -= in_upper_half * lower_popcount
        bit_offsets += in_upper_half * half_width
    return bit_offsets + _SET_BITS[(words >> bit_offsets).astype(np.uint8), ranks]
