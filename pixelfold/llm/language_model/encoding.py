"""Encode texts as trigrams of word ids, using a broadcast lookup for frequent words and a join for the rest.

Texts are never shuffled. Only trigrams that contain a non-broadcast word go through the join. Tokenization and word
lookup are expensive, so texts that are read more than once are materialized as ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.batches import to_lists
from pixelfold.llm import blocks, corpus
from pixelfold.llm.language_model.model import END, RARE, SymbolTable, tokenize
from pixelfold.llm.language_model.trie import downcast_ids
from pixelfold.llm.text import lengths_to_offsets, slices
from pixelfold.sources.tables import Store

ENCODED_FIELDS = "ids binary, rare_words array<bigint>, n_tokens bigint, n_frequent bigint, frequent_logs double"
ID_TYPE = np.dtype("<i4")
TABLE_COMPRESSION_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
PENDING_FIELDS = "trigrams array<int>, owners array<bigint>, words array<bigint>"
PENDING_PER_ROW = 1024
LOW_BITS, HIGH_BITS = 20, 21

Partitioner = Callable[[blocks.Columns], pa.RecordBatch]


def pack_trigrams(trigrams: np.ndarray) -> blocks.Columns:
    """Pack each trigram into two integers: the low bits of its ids, and the high bits, which are mostly zero."""
    lows, highs = np.zeros((2, trigrams.shape[1]), np.int64)
    wide_idx = np.flatnonzero(trigrams.max(axis=0) >= 1 << LOW_BITS)
    for ids in trigrams:
        lows <<= LOW_BITS
        lows |= ids & (1 << LOW_BITS) - 1
        highs[wide_idx] = highs[wide_idx] << HIGH_BITS | ids[wide_idx] >> LOW_BITS
    return lows, highs


def unpack_trigrams(lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    wide_idx = np.flatnonzero(highs != 0)
    positions = np.array([2, 1, 0])
    upper_bits = downcast_ids(
        (highs[wide_idx] >> positions[:, None] * HIGH_BITS & (1 << HIGH_BITS) - 1)
        << LOW_BITS
    )
    trigrams = np.empty((3, len(lows)), upper_bits.dtype)
    for ids, position in zip(trigrams, positions):
        np.right_shift(lows, position * LOW_BITS, out=ids)
    trigrams &= (1 << LOW_BITS) - 1
    trigrams[:, wide_idx] |= upper_bits
    return trigrams


def encode(texts: DataFrame, symbols: SymbolTable, store: Store) -> DataFrame:
    """Replace the ``text`` column with ``ENCODED_FIELDS`` and materialize the result.

    ``ids`` holds ``RARE`` for each non-broadcast word, and ``rare_words`` holds their hashes in the same order.
    ``n_frequent`` counts the remaining tokens, and ``frequent_logs`` is the sum of log10(count + 0.5) over them.
    """
    broadcast_symbols = runtime.broadcast(symbols)

    def encode_batch(batch: pa.Array) -> dict:
        words, hashes = tokenize(batch)
        ids = broadcast_symbols.value.look_up(hashes)
        counts = broadcast_symbols.value.counts
        log_counts = np.where(ids == RARE, 0.0, np.log10(counts[ids] + 0.5))
        ids = ids.astype(ID_TYPE).take(words.codes)
        rare_idx = np.flatnonzero(ids == RARE)
        n_rare = np.diff(np.searchsorted(rare_idx, words.bounds))
        buffers = [
            None,
            pa.py_buffer(words.bounds * ID_TYPE.itemsize),
            pa.py_buffer(ids),
        ]
        return {
            "ids": pa.Array.from_buffers(pa.large_binary(), len(batch), buffers),
            "rare_words": to_lists(hashes[words.codes[rare_idx]], n_rare),
            "n_tokens": words.counts + 1,
            "n_frequent": words.counts - n_rare + bool(counts[END]),
            "frequent_logs": np.bincount(
                words.owners, log_counts.take(words.codes), len(batch)
            )
            + np.log10(counts[END] + 0.5),
        }

    encoded = texts.withColumn(
        "text", corpus.text_udf(encode_batch, ENCODED_FIELDS)("text")
    )
    with runtime.default_settings(texts.sparkSession, TABLE_COMPRESSION_CONF):
        return store(encoded.select(*texts.drop("text").columns, "text.*"))


def partition_trigrams(
    texts: DataFrame,
    symbols: SymbolTable,
    joined_ids: DataFrame,
    partitioner: Partitioner,
    store: Store,
) -> DataFrame:
    """Extract all trigrams from a table of ``owner`` and raw or encoded ``text``, and partition them into blocks.

    ``partitioner`` receives chunks of five columns: the three trigram ids, the owner, and the predicted word's
    ``n_bigrams`` from ``joined_ids`` (0 if it has no match).
    """
    broadcast_symbols = runtime.broadcast(symbols)
    if "text" in texts.columns and symbols.n_joined_words:
        texts = encode(texts, symbols, store)
    texts = (
        texts.select("owner", "text")
        if "text" in texts.columns
        else texts.select("owner", "ids", "rare_words")
    )

    def iter_trigrams(
        batches: Iterator[pa.RecordBatch], pending: bool
    ) -> Iterator[blocks.Columns]:
        for chunk in (batch[span] for batch in batches for span in slices(batch[1])):
            trigrams, lengths, hashes = _extract_trigrams(
                chunk, broadcast_symbols.value
            )
            mask = (trigrams < 0).any(axis=0) == pending
            yield trigrams.compress(mask, axis=1), np.repeat(
                chunk["owner"].to_numpy(), lengths
            )[mask], hashes

    def iter_resolved_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[blocks.Columns]:
        for trigrams, owners, _ in iter_trigrams(batches, pending=False):
            if len(owners):
                yield *trigrams, owners, np.zeros(len(owners), np.int8)

    def build_pending_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for trigrams, owners, hashes in iter_trigrams(batches, pending=True):
            spans = (
                slice(start, start + PENDING_PER_ROW)
                for start in range(0, len(owners), PENDING_PER_ROW)
            )
            if rows := [
                _build_pending_row(trigrams[:, span], owners[span], hashes)
                for span in spans
            ]:
                columns = [
                    to_lists(np.concatenate(cells), list(map(len, cells)))
                    for cells in zip(*rows)
                ]
                yield pa.record_batch(columns, ["trigrams", "owners", "words"])

    def to_blocks(df: DataFrame, extract_chunks: Callable) -> DataFrame:
        return runtime.map_batches(
            df,
            lambda batches: map(
                partitioner, blocks.coalesce_chunks(extract_chunks(batches))
            ),
            blocks.BLOCK_FIELDS,
        )

    if not symbols.n_joined_words:
        return to_blocks(texts, iter_resolved_trigrams)
    pending_rows = runtime.map_batches(texts, build_pending_batches, PENDING_FIELDS)
    pending_rows = store(
        pending_rows.withColumn("row", F.monotonically_increasing_id())
    )
    matches = pending_rows.select(
        "row", F.posexplode("words").alias("place", "word")
    ).join(joined_ids, "word")
    matches_by_row = matches.groupBy("row").agg(
        F.collect_list(F.struct("place", "id", "n_bigrams")).alias("found")
    )
    pending_with_ids = pending_rows.join(matches_by_row, "row", "left").select(
        "trigrams", "owners", "found"
    )
    return to_blocks(texts, iter_resolved_trigrams).union(
        to_blocks(pending_with_ids, _resolve_pending_trigrams)
    )


def _extract_trigrams(
    texts: pa.RecordBatch, symbols: SymbolTable
) -> tuple[np.ndarray, ...]:
    if "text" in texts.column_names:
        return symbols.trigrams(texts["text"])
    ids = np.frombuffer(b"".join(texts["ids"].to_numpy(zero_copy_only=False)), ID_TYPE)
    offsets = (
        lengths_to_offsets(pc.binary_length(texts["ids"]).to_numpy())
        // ID_TYPE.itemsize
    )
    return symbols.trigrams_of_ids(
        ids, offsets, texts["rare_words"].flatten().to_numpy()
    )


def _build_pending_row(
    trigrams: np.ndarray, owners: np.ndarray, hashes: np.ndarray
) -> blocks.Columns:
    """Build a ``PENDING_FIELDS`` row, in which ``~i`` is a placeholder for the id of ``words[i]``."""
    ids = trigrams.flatten()
    hash_idx, word_idx = np.unique(~ids[ids < 0], return_inverse=True)
    ids[ids < 0] = ~word_idx
    return ids, owners.astype(np.int64), hashes[hash_idx]


def _resolve_pending_trigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[blocks.Columns]:
    for trigrams, owners, matches in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        trigrams = trigrams.values.to_numpy().reshape(3, -1)
        ids = np.full(-trigrams.min(), RARE)
        n_bigrams = np.zeros(-trigrams.min(), np.int64)
        if matches.is_valid:
            word_idx, *values = (field.to_numpy() for field in matches.values.flatten())
            ids[word_idx], n_bigrams[word_idx] = values
        is_pending = trigrams < 0
        word_idx = np.maximum(~trigrams, 0)
        resolved = downcast_ids(np.where(is_pending, ids[word_idx], trigrams))
        yield *resolved, owners.values.to_numpy(), np.where(
            is_pending[2], n_bigrams[word_idx[2]], 0
        )
