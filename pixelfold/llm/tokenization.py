"""Tokenize documents and conversations into training examples: token ids and a loss mask.

``ids`` holds little-endian unsigned 32-bit integers. ``loss_mask`` holds one byte (0 or 1) per token, and is null if
every token contributes to the loss.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pixelfold import runtime, storage
from pixelfold.llm import corpus
from pixelfold.llm.text import Parts, slices, split_words, to_numpy

ID_TYPE = np.dtype("<u4")
DEFAULT_FILE = "word_bpe_49k.json"
# Size limit of each task's word-to-ids cache. Frequent words appear early, so they are cached before it fills up.
REMEMBERED_BYTES = 32 * 2**20
N_SLOTS = 2**22
WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """A serialized ``tokenizers`` definition and the token id that ends a document or a turn."""

    definition: str
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, location: str | None = None, end_id: int = 2
    ) -> Vocabulary:
        """Load a tokenizer file, by default from the local ``TOKENIZER_DIR``. Executors do not need a copy of it."""
        location = location or "file:" + os.path.abspath(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        return cls(storage.read_bytes(spark, location).decode(), end_id)

    @property
    def nbytes(self) -> int:
        return len(self.definition)


def tokenize_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``loss_mask`` for each row. Null or empty text yields only the end id."""
    return docs.select(
        "doc_id",
        _token_ids(vocabulary).alias("ids"),
        F.lit(None).cast("binary").alias("loss_mask"),
    )


def tokenize_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    loss_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Tokenize turns (``conv_id``, ``turn``, ``role``, ``text``) into ``conv_id``, ``part``, ``ids`` and ``loss_mask``.

    Only turns from ``loss_role`` contribute to the loss. Conversations are split into parts of ``turns_per_part`` turn
    numbers to bound the row size. Duplicate rows are dropped, ties on turn number are ordered by role and ids, and
    turns with a null number are grouped into a null part.
    """
    deduplicated = turns.select("conv_id", "turn", "role", "text").distinct()
    encoded = deduplicated.withColumn("ids", _token_ids(vocabulary))
    mask_byte = F.when(F.col("role") == loss_role, "\x01").otherwise("\x00")
    mask = F.repeat(mask_byte, (F.octet_length("ids") / ID_TYPE.itemsize).cast("int"))
    turn = F.struct("turn", "role", F.hex("ids").alias("ids"), mask.alias("mask"))
    parts = encoded.groupBy(
        "conv_id", F.floor(F.col("turn") / turns_per_part).alias("part")
    )
    return parts.agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id",
        "part",
        F.unhex(F.array_join("turns.ids", "")).alias("ids"),
        F.array_join("turns.mask", "").cast("binary").alias("loss_mask"),
    )


def _token_ids(vocabulary: Vocabulary) -> Column:
    broadcast_vocabulary = runtime.broadcast(vocabulary)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(broadcast_vocabulary.value)
        return (
            pa.array(encoder.encode(texts[chunk]), pa.binary())
            for texts in batches
            for chunk in slices(texts)
        )

    return runtime.batch_udf(encode, "binary", evaluate_once=True)(
        corpus.sanitize_text()
    )


class Encoder:
    """Encodes each text to the ids the tokenizer produces for the full text, followed by the end id.

    A tokenizer that discards whitespace encodes words independently. In that case each distinct word is encoded once
    and cached, which is about ten times faster. Other tokenizers fall back to encoding full texts.
    """

    _PROBE = " Two  words,\tthen\n\n12 more: it's é ́x\r\n\x0b\x0c(done) "
    _SEPARATOR = "\x01"

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([vocabulary.end_id], ID_TYPE).tobytes()
        self._separator, probe_ids, *probe_word_ids = self._each(
            [self._SEPARATOR, self._PROBE, *self._PROBE.split()]
        )
        self.is_word_wise = probe_ids == b"".join(probe_word_ids)
        # Hash table that maps a word's hash to its index in the cache. Index 0 marks an empty slot.
        self._slots = np.zeros(N_SLOTS, np.int32)
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([b""], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self.is_word_wise:
            return [ids + self._end for ids in self._each(texts.to_pylist())]
        words = split_words(texts)
        ids = self._of_words(words)
        _, offsets, data = ids.buffers()
        bounds = np.frombuffer(offsets, np.int64)[words.bounds].tolist()
        return [
            data[start:stop].to_pybytes() + self._end
            for start, stop in itertools.pairwise(bounds)
        ]

    def _each(self, texts: list[str]) -> list[bytes]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _of_words(self, words: Parts) -> pa.Array:
        distinct = words.distinct.cast(pa.large_string())
        slots = words.hashes() % N_SLOTS
        cache_indices = self._slots[slots]
        is_cached = to_numpy(pc.equal(self._words.take(cache_indices), distinct))
        misses = np.flatnonzero(~is_cached)
        new_words = distinct.take(misses)
        batches = (
            to_numpy(new_words.slice(start, WORDS_PER_CALL))
            for start in range(0, len(misses), WORDS_PER_CALL)
        )
        new_ids = pa.array(
            [ids for batch in batches for ids in self._in_one_call(batch.tolist())],
            pa.large_binary(),
        )
        all_ids = pa.concat_arrays([self._ids.take(cache_indices[is_cached]), new_ids])
        if self._words.nbytes + self._ids.nbytes < REMEMBERED_BYTES:
            insertable = np.flatnonzero(cache_indices[misses] == 0)
            self._slots[slots[misses[insertable]]] = len(self._words) + np.arange(
                len(insertable)
            )
            self._words = pa.concat_arrays([self._words, new_words.take(insertable)])
            self._ids = pa.concat_arrays([self._ids, new_ids.take(insertable)])
            runtime.release_memory()
        positions = (
            np.where(
                is_cached,
                np.cumsum(is_cached),
                np.count_nonzero(is_cached) + np.cumsum(~is_cached),
            )
            - 1
        )
        return all_ids.take(positions[words.codes])

    def _in_one_call(self, words: list[str]) -> list[bytes]:
        """Encode words in one tokenizer call, joined by a rare separator, to amortize the per-call overhead."""
        if len(self._separator) == ID_TYPE.itemsize:
            [ids] = self._each([f" {self._SEPARATOR} ".join([*words, ""])])
            ends = np.flatnonzero(
                np.frombuffer(ids, ID_TYPE) == np.frombuffer(self._separator, ID_TYPE)
            )
            if len(ends) == len(words):
                offsets = (ID_TYPE.itemsize * np.r_[-1, ends]).tolist()
                return [
                    ids[prev_end + ID_TYPE.itemsize : end]
                    for prev_end, end in itertools.pairwise(offsets)
                ]
        return self._each(words)
