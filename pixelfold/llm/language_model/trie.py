"""One shard of the model: smoothed trigram probabilities in an Elias-Fano trie (Pibiri and Venturini, 2017).

A trigram (w1, w2, w3) is stored under the path (w2, w1, w3), so all lookups for one prediction share a root. Bigrams
are stored under the same root, with ``WILDCARD_ID`` in place of w1. A batch of paths is an array of shape (3, n), with
one path per column and the word ids in this order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields, is_dataclass
from typing import Any, get_type_hints

import numpy as np

from pixelfold.llm.language_model.elias_fano import EliasFano, PackedIntegers
from pixelfold.llm.text import lengths_to_offsets, run_offsets, segment_sums

WILDCARD_ID = 0
VALUE_BITS = 10
# Bounds memory use: a lookup allocates about 20 temporary arrays of this length.
LOOKUPS_PER_BATCH = 2**16
# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
DEFAULT_DISCOUNTS = (0.75, 1.0, 1.25)
# Discounts are estimated from the number of n-grams with each count below this threshold.
HIGH_COUNT = 5

# Sorted distinct paths and their counts.
NgramCounts = tuple[np.ndarray, np.ndarray]


def to_trigrams(
    first_ids: np.ndarray, second_ids: np.ndarray, third_ids: np.ndarray
) -> np.ndarray:
    return downcast_ids(np.stack(np.broadcast_arrays(second_ids, first_ids, third_ids)))


def downcast_ids(ids: np.ndarray) -> np.ndarray:
    """Downcast ids to int32 if they fit, halving memory use."""
    return ids.astype(np.int32, copy=False) if ids.max(initial=0) < 2**31 else ids


def sort_keys(paths: np.ndarray) -> np.ndarray:
    """Encode each path as an order-preserving int64 key, using dense ranks where the raw ids would overflow."""
    keys = paths[0].astype(np.int64)
    for ids in paths[1:]:
        if (int(keys.max(initial=0)) + 1) * (int(ids.max(initial=0)) + 1) >= 2**63:
            keys, ids = (_deduplicate_paths(values[None])[2] for values in (keys, ids))
        keys *= int(ids.max(initial=0)) + 1
        keys += ids
    return keys


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``keys``.

    Sorting plain integers is much faster than ``argsort``, so each key's index is packed into its low bits. Key bits
    that do not fit are sorted in a later pass, prefixed with the rank of the bits already sorted.
    """
    order = np.arange(len(keys))
    index_bits = len(keys).bit_length()
    remaining_bits = int(keys.max(initial=0)).bit_length()
    ranks = None
    rank_bits = 0
    while remaining_bits:
        width = min(remaining_bits, 64 - index_bits - rank_bits)
        remaining_bits -= width
        if ranks is None:
            packed = keys >> remaining_bits
        else:
            packed = ranks << width
            packed |= downcast_ids(keys >> remaining_bits & (1 << width) - 1).take(
                order
            )
        packed <<= index_bits
        packed |= order
        packed.view(np.uint64).sort()
        np.bitwise_and(packed, (1 << index_bits) - 1, out=order)
        if remaining_bits:
            packed >>= index_bits
            ranks = lengths_to_offsets(packed[1:] != packed[:-1])
            rank_bits = int(ranks[-1]).bit_length()
    return order


def sum_by_path(paths: np.ndarray, counts: np.ndarray) -> NgramCounts:
    distinct, order, offsets = _group_paths(paths)
    return distinct, segment_sums(counts[order], offsets)


def count_paths(paths: np.ndarray) -> NgramCounts:
    """Count the occurrences of each path. When paths can be decoded from their keys, only the keys need sorting."""
    radices = [int(ids.max(initial=0)) + 1 for ids in paths]
    if math.prod(radices) >= 2**63:
        return sum_by_path(paths, np.ones(paths.shape[1], np.int8))
    keys = np.sort(sort_keys(paths))
    offsets = run_offsets(keys)
    keys = keys[offsets[:-1]]
    distinct = np.empty((len(paths), len(offsets) - 1), paths.dtype)
    for ids, radix in zip(distinct[::-1], radices[::-1]):
        quotients = keys // radix
        keys, ids[:] = quotients, keys - quotients * radix
    return distinct, np.diff(offsets)


def continuation_counts(trigrams: np.ndarray) -> NgramCounts:
    """Given distinct trigrams, return each suffix bigram with its number of distinct preceding words."""
    return count_paths(_to_bigrams(trigrams))


def counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, HIGH_COUNT), minlength=HIGH_COUNT + 1)


def estimate_discounts(count_histogram: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts."""
    frequencies = count_histogram[1:HIGH_COUNT]
    if not frequencies.all():
        return np.array(DEFAULT_DISCOUNTS)
    counts = np.arange(1, 4)
    scale = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
    return np.clip(
        counts - (counts + 1) * scale * frequencies[1:] / frequencies[:-1],
        0.1,
        counts - 0.01,
    )


@dataclass(frozen=True)
class QuantisedArray:
    """Positive values quantised to short codes. Levels are evenly spaced on a log scale to bound the relative error."""

    codes: PackedIntegers
    levels: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> QuantisedArray:
        logs = np.log(values)
        codes = np.rint(
            (logs - logs.min()) / (np.ptp(logs) or 1) * (2**VALUE_BITS - 1)
        ).astype(np.int64)
        means = np.bincount(codes, values) / np.maximum(np.bincount(codes), 1)
        return cls(
            PackedIntegers.of(codes, VALUE_BITS), means.astype("<f8").view("<u8")
        )

    def at(self, nodes: np.ndarray, default: float) -> np.ndarray:
        return np.where(
            nodes < 0,
            default,
            self.levels.view("<f8")[self.codes[np.maximum(nodes, 0)]],
        )


@dataclass(frozen=True)
class TrieLevel:
    """The nodes at one depth. The children of parent ``p`` are the nodes from ``pointers[p]`` to ``pointers[p + 1]``.

    To keep labels monotonically increasing, a node's label is ``base + word id + 1``, where ``base`` is the last label
    of the previous sibling group. The label of node ``n`` is ``labels[n + 1]``.
    """

    pointers: EliasFano
    labels: EliasFano

    @classmethod
    def of(cls, pointers: np.ndarray, ids: np.ndarray) -> TrieLevel:
        deltas = ids.astype(np.int64) + 1
        bases = np.repeat(
            lengths_to_offsets(deltas[pointers[1:] - 1])[:-1], np.diff(pointers)
        )
        return cls(EliasFano.of(pointers), EliasFano.of(np.r_[0, bases + deltas]))

    def children(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the child for each (parent, id) pair, or -1 if absent, by successor search from the parent's base."""
        valid_indices = np.flatnonzero(parents >= 0)
        parents, run_lengths = _run_length_encode(parents[valid_indices])
        bases = self.labels[self.pointers[parents]]
        ends = self.pointers[parents + 1]
        positions, is_match = self.labels.successor(
            np.repeat(bases, run_lengths) + ids[valid_indices] + 1
        )
        nodes = np.full(len(ids), -1)
        nodes[valid_indices] = np.where(
            is_match & (positions <= np.repeat(ends, run_lengths)), positions - 1, -1
        )
        return nodes


@dataclass(frozen=True)
class Trie:
    """An n-gram trie with a backoff weight per context and a discounted probability per word."""

    roots: TrieLevel
    contexts: TrieLevel
    words: TrieLevel
    backoffs: QuantisedArray
    probabilities: QuantisedArray

    @classmethod
    def estimate(
        cls,
        trigrams: NgramCounts,
        bigrams: NgramCounts,
        discounts: Sequence[np.ndarray],
    ) -> Trie:
        """Build a trie with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

        ``discounts`` holds the trigram discounts, then the bigram discounts.
        """
        discounted = _apply_discounts(*trigrams, discounts[0]), _apply_discounts(
            *bigrams, discounts[1]
        )
        paths, probabilities, backoffs = map(np.hstack, zip(*discounted))
        del discounted
        order = np.argsort(sort_keys(paths), kind="stable")
        paths = paths.take(order, axis=1)
        probabilities = QuantisedArray.of(probabilities[order])
        context_offsets = _context_bounds(paths)
        backoffs = QuantisedArray.of(backoffs[order[context_offsets[:-1]]])
        root_ids, context_ids = paths[:2].take(context_offsets[:-1], axis=1)
        root_offsets = run_offsets(root_ids)
        roots = TrieLevel.of(
            np.array([0, len(root_offsets) - 1]), root_ids[root_offsets[:-1]]
        )
        return cls(
            roots,
            TrieLevel.of(root_offsets, context_ids),
            TrieLevel.of(context_offsets, paths[2]),
            backoffs,
            probabilities,
        )

    def probability(
        self, trigrams: np.ndarray, unigram_probs: np.ndarray
    ) -> np.ndarray:
        """Return P(word | context) for each trigram, given the unigram probability of each trigram's predicted word."""
        trigrams, trigram_indices, trigram_inverse = _deduplicate_paths(trigrams)
        bigrams, bigram_indices, bigram_inverse = _deduplicate_paths(
            _to_bigrams(trigrams)
        )
        bigram_probs = self._interpolated(
            bigrams, unigram_probs[trigram_indices[bigram_indices]]
        )
        return np.minimum(
            self._interpolated(trigrams, bigram_probs[bigram_inverse]), 1.0
        )[trigram_inverse]

    def _interpolated(
        self, paths: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        batches = (
            slice(start, start + LOOKUPS_PER_BATCH)
            for start in range(0, len(lower_order_probs), LOOKUPS_PER_BATCH)
        )
        return np.concatenate(
            [
                self._look_up(paths[:, batch], lower_order_probs[batch])
                for batch in batches
            ]
        )

    def _look_up(self, paths: np.ndarray, lower_order_probs: np.ndarray) -> np.ndarray:
        context_offsets = _context_bounds(paths)
        (root_ids, context_ids), paths_per_context = paths[
            :2, context_offsets[:-1]
        ], np.diff(context_offsets)
        roots, contexts_per_root = _run_length_encode(root_ids)
        root_nodes = self.roots.children(np.zeros(len(roots), np.int64), roots)
        context_nodes = self.contexts.children(
            np.repeat(root_nodes, contexts_per_root), context_ids
        )
        word_nodes = self.words.children(
            np.repeat(context_nodes, paths_per_context), paths[2]
        )
        backoffs = np.repeat(self.backoffs.at(context_nodes, 1.0), paths_per_context)
        return self.probabilities.at(word_nodes, 0.0) + backoffs * lower_order_probs

    def to_bytes(self) -> bytes:
        """Serialise as little-endian 64-bit words: the array count, the lengths, then the arrays in field order."""
        arrays = list(_flatten(self))
        return np.concatenate(
            [np.array([len(arrays), *map(len, arrays)], "<u8"), *arrays]
        ).tobytes()

    @classmethod
    def from_buffer(cls, buffer: Any) -> Trie:
        """Load a trie whose arrays are zero-copy views of the buffer, without decoding them."""
        words = np.frombuffer(buffer, "<u8")
        lengths, payload = np.split(words[1:], [int(words[0])])
        return _unflatten(
            cls, iter(np.split(payload, np.cumsum(lengths.astype(np.int64))))
        )


def _to_bigrams(trigrams: np.ndarray) -> np.ndarray:
    bigrams = trigrams.copy()
    bigrams[1] = WILDCARD_ID
    return bigrams


def _group_paths(paths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct paths, the indices that sort all paths, and the group offsets in sorted order."""
    keys = sort_keys(paths)
    order = stable_argsort(keys)
    offsets = run_offsets(keys.take(order))
    return paths.take(order[offsets[:-1]], axis=1), order, offsets


def _deduplicate_paths(paths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct paths, their first-occurrence indices and the inverse indices, like ``np.unique``."""
    distinct, order, offsets = _group_paths(paths)
    inverse = np.empty_like(order)
    inverse[order] = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return distinct, order[offsets[:-1]], inverse


def _context_bounds(paths: np.ndarray) -> np.ndarray:
    return run_offsets(sort_keys(paths[:2]))


def _run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    offsets = run_offsets(values)
    return values[offsets[:-1]], np.diff(offsets)


def _apply_discounts(
    paths: np.ndarray, counts: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the paths, their discounted probabilities, and the backoff weight of each path's context."""
    offsets = _context_bounds(paths)
    path_discounts = discounts[np.minimum(counts, 3) - 1]
    totals, discount_totals = (
        np.repeat(np.add.reduceat(values, offsets[:-1]), np.diff(offsets))
        for values in (counts, path_discounts)
    )
    return paths, (counts - path_discounts) / totals, discount_totals / totals


def _flatten(value: Any) -> Iterator[np.ndarray]:
    if is_dataclass(value):
        for field in fields(value):
            yield from _flatten(getattr(value, field.name))
    else:
        yield np.array(value, "<u8", ndmin=1)


def _unflatten(target_type: type, arrays: Iterator[np.ndarray]) -> Any:
    if is_dataclass(target_type):
        return target_type(
            *(
                _unflatten(field_type, arrays)
                for field_type in get_type_hints(target_type).values()
            )
        )
    return int(next(arrays)[0]) if target_type is int else next(arrays)
