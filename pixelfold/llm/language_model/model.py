"""Data structures of a trained model, and the mapping from texts to trigrams and from trigrams to shards."""

from __future__ import annotations

import io
from dataclasses import asdict, dataclass, field, fields, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold import storage
from pixelfold.llm.language_model.trie import to_trigrams
from pixelfold.llm.text import Parts, lengths_to_offsets, concat_ranges, split_words
from pixelfold.sources.tables import read_parquet

# Ids reserved for special tokens. Id 0 is the trie's WILDCARD_ID.
START, END, RARE, FIRST_WORD = 1, 2, 3, 4
# Maximum number of words to broadcast. The remaining words get their ids from a join.
MAX_FREQUENT_WORDS = 2**20 - FIRST_WORD
# The Bloom filter of joined words has one 64-bit slot per few words, capped to limit its broadcast size.
WORDS_PER_SLOT, MAX_SLOTS = 4, 2**21

WORD_COUNTS = "word_counts"
JOINED_IDS = "joined_ids"
TRIES = "tries"
SUMMARY = "summary.npz"
WORD_COUNT_FIELDS = "word bigint, uses bigint"
JOINED_ID_FIELDS = "word bigint, id bigint, n_bigrams bigint"
# Pseudocount added to each id's unigram weight, on top of the number of distinct bigrams that end in it.
UNIGRAM_PRIOR = 0.5


def tokenize(texts: pa.Array) -> tuple[Parts, np.ndarray]:
    """Split texts into ASCII-lowercased words and hash each distinct word."""
    words = split_words(pc.ascii_lower(texts))
    return words, words.hashes().view(np.int64)


def trie_file_name(shard: int) -> str:
    return f"{shard:08d}.trie"


@dataclass(frozen=True)
class SymbolTable:
    """The ids of the frequent words and the count of each id, which determine the shard of every context.

    Takes 24 MiB for 2^20 ids. Other words seen at least twice get the subsequent ids, which are looked up with a
    join. Words seen once share the id ``RARE``, which therefore also represents unseen words. The Bloom filter
    ``joined_filter`` lets most of them skip the join. A saturated filter costs time but does not affect results.
    """

    hashes: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    shard_tokens: int
    n_joined_words: int = 0
    joined_tokens: int = 0
    joined_filter: np.ndarray = field(default_factory=lambda: np.array([-1]))

    @classmethod
    def of(
        cls,
        hashes: np.ndarray,
        word_counts: np.ndarray,
        n_texts: int,
        rare_tokens: int,
        shard_tokens: int,
    ) -> SymbolTable:
        frequency_order = np.lexsort((hashes, -word_counts))
        hash_order = np.argsort(hashes[frequency_order])
        counts = np.r_[
            0, n_texts, n_texts, rare_tokens, word_counts[frequency_order]
        ].astype(np.int64)
        return cls(
            hashes[frequency_order][hash_order],
            FIRST_WORD + hash_order,
            counts,
            shard_tokens,
        )

    @property
    def nbytes(self) -> int:
        return (
            self.hashes.nbytes
            + self.ids.nbytes
            + self.counts.nbytes
            + self.joined_filter.nbytes
        )

    @property
    def n_tokens(self) -> int:
        """Number of words and end tokens in the training texts."""
        return int(self.counts[END:].sum() + self.joined_tokens)

    @property
    def n_shards(self) -> int:
        return int((self.counts.sum() + self.joined_tokens) // self.shard_tokens) + 1

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), RARE)
        order = np.argsort(hashes)
        indices = np.empty(len(hashes), np.int64)
        indices[order] = np.searchsorted(self.hashes[:-1], hashes[order])
        return np.where(self.hashes[indices] == hashes, self.ids[indices], RARE)

    def with_filter(self, joined_words: DataFrame) -> SymbolTable:
        """Return a copy with a Bloom filter. A hash's low 12 bits pick two bits to set, and the rest pick the slot."""
        slots = np.zeros(
            min(self.n_joined_words // WORDS_PER_SLOT + 1, MAX_SLOTS), np.int64
        )
        bits = F.expr(
            "shiftleft(1L, int(word & 63)) | shiftleft(1L, int(shiftright(word, 6) & 63))"
        )
        slot_masks = (
            joined_words.groupBy(F.pmod(F.shiftright("word", 12), F.lit(len(slots))))
            .agg(F.bit_or(bits))
            .toArrow()
        )
        slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
        return replace(self, joined_filter=slots)

    def may_be_joined(self, hashes: np.ndarray) -> np.ndarray:
        bits = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63)
        return (
            self.joined_filter[(hashes >> 12) % len(self.joined_filter)] & bits == bits
        )

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one trigram per word or end token, the trigram count of each text, and the hashes of rare words.

        An id that must be resolved by the join gets the placeholder ``~i``, where ``i`` indexes the returned hashes.
        """
        words, hashes = tokenize(texts)
        ids = self.look_up(hashes).astype(np.int32).take(words.codes)
        return self.trigrams_of_ids(ids, words.bounds, hashes[words.codes[ids == RARE]])

    def trigrams_of_ids(
        self, ids: np.ndarray, offsets: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Like ``trigrams``, for encoded texts delimited by ``offsets``. ``hashes`` has one word hash per ``RARE``."""
        ids = np.insert(ids, offsets[1:], END)
        if self.n_joined_words:
            ids[ids == RARE] = np.where(
                self.may_be_joined(hashes), ~np.arange(len(hashes)), RARE
            )
        starts = offsets[:-1] + np.arange(len(offsets) - 1)
        previous = np.roll(ids, 1)
        previous[starts] = START
        second_previous = np.roll(previous, 1)
        second_previous[starts] = START
        return to_trigrams(second_previous, previous, ids), np.diff(offsets) + 1, hashes

    def shards(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each trigram's shard, range-partitioning contexts into about ``shard_tokens`` training tokens each.

        Sorted trigrams get sorted shard ids. A skewed word (too frequent for one shard) is spread over several shards
        by the word before it. Each of them holds a subset of the word's trigrams and all of its bigrams.
        """
        previous, second_previous, _ = trigrams
        positions = self._positions(previous)
        is_skewed = self.is_spread(previous)
        fractions = self._positions(second_previous[is_skewed]) / (
            self._tokens_before[-1] + self.joined_tokens
        )
        positions[is_skewed] += (self.counts[previous[is_skewed]] * fractions).astype(
            np.int64
        )
        return positions // self.shard_tokens

    def is_spread(self, ids: np.ndarray) -> np.ndarray:
        return (ids < len(self.counts)) & (
            self.counts.take(ids, mode="clip") > self.shard_tokens // 2
        )

    def spread_shards(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all pairs of a skewed word id and a shard that can hold trigrams with it as the previous word."""
        ids = np.flatnonzero(self.is_spread(np.arange(len(self.counts))))
        first_shards = self._tokens_before[ids] // self.shard_tokens
        n_shards = self._tokens_before[ids + 1] // self.shard_tokens - first_shards + 1
        return np.repeat(ids, n_shards), concat_ranges(first_shards, n_shards)

    def _positions(self, ids: np.ndarray) -> np.ndarray:
        """Count the training tokens of all lower ids. Joined ids are assigned by hash, so use their mean count."""
        positions = self._tokens_before.take(ids, mode="clip")
        is_joined = ids >= len(self.counts)
        if is_joined.any():
            fractions = (
                (ids[is_joined] - len(self.counts))
                % self.n_joined_words
                / self.n_joined_words
            )
            positions[is_joined] += (fractions * self.joined_tokens).astype(np.int64)
        return positions

    @cached_property
    def _tokens_before(self) -> np.ndarray:
        return lengths_to_offsets(self.counts)


@dataclass(frozen=True)
class LanguageModel:
    """The size-bounded, in-memory part of a model. Its tries, joined ids and word counts are under ``location``.

    ``unigrams`` holds the probabilities of the broadcast ids, normalised by ``unigram_total``. ``n_rare_words`` is
    the number of distinct non-broadcast words.
    """

    location: str
    symbols: SymbolTable
    unigrams: np.ndarray
    unigram_total: float
    n_rare_words: int

    @property
    def n_distinct_tokens(self) -> int:
        return (
            len(self.symbols.hashes)
            + self.n_rare_words
            + bool(self.symbols.counts[END])
        )

    def joined_ids(self, spark: SparkSession) -> DataFrame:
        return read_parquet(
            spark, storage.join(self.location, JOINED_IDS), JOINED_ID_FIELDS
        )

    def word_counts(self, spark: SparkSession) -> DataFrame:
        return read_parquet(
            spark, storage.join(self.location, WORD_COUNTS), WORD_COUNT_FIELDS
        )

    def save(self, spark: SparkSession) -> None:
        """Write the summary file. It is written last, so its presence marks the model as complete."""
        buffer = io.BytesIO()
        totals = {
            "unigram_total": self.unigram_total,
            "n_rare_words": self.n_rare_words,
        }
        np.savez(buffer, unigrams=self.unigrams, **totals, **asdict(self.symbols))
        storage.publish_bytes(
            spark, storage.join(self.location, SUMMARY), buffer.getvalue()
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LanguageModel:
        summary = np.load(
            io.BytesIO(storage.read_bytes(spark, storage.join(location, SUMMARY)))
        )
        symbols = SymbolTable(
            **{
                f.name: summary[f.name][()]
                for f in fields(SymbolTable)
                if f.name in summary
            }
        )
        totals = float(summary["unigram_total"]), int(summary["n_rare_words"])
        return cls(
            storage.qualify(spark, location), symbols, summary["unigrams"], *totals
        )
