"""Score texts with a trained model. Logarithms are summed in fixed point, so results do not depend on task order."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold import runtime, storage
from pixelfold.llm import blocks, corpus
from pixelfold.llm.language_model import encoding
from pixelfold.llm.language_model.model import (
    RARE,
    TRIES,
    UNIGRAM_PRIOR,
    LanguageModel,
    trie_file_name,
)
from pixelfold.llm.language_model.trie import Trie, stable_argsort, sort_keys
from pixelfold.llm.text import sum_by_key
from pixelfold.sources.folders import open_location
from pixelfold.sources.tables import materialize

# Fixed-point scale for log10 values. The model's values are already quantised; the unigram baseline must be exact.
LOG_PROB_SCALE = 10**5
BASE_TYPE = "decimal(18, 14)"
DOCUMENTS_PER_TASK = 20_000


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` per row.

    Tokens are the words plus one end token. ``score`` is the text's log10 probability, treating all unseen words as
    one word. ``base_score`` is the same under a unigram model with add-0.5 smoothing. Null text is scored as empty
    text. Duplicate rows and rows with null ids each produce an output row. Other columns are dropped.
    """
    keyed_docs, key_col = corpus.with_row_keys(docs.select("doc_id", "text"))
    texts = keyed_docs.select(
        F.col(key_col).alias("owner"), "doc_id", corpus.sanitize_text()
    )
    texts = encoding.encode(texts, model.symbols, lambda df: materialize(df, "words"))
    n_tasks = max(
        math.ceil(keyed_docs.count() / DOCUMENTS_PER_TASK),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    totals = _score_words(texts, model).join(
        _score_trigrams(texts.drop("doc_id"), model, n_tasks), "owner"
    )
    log_denominator = math.log10(
        model.symbols.n_tokens + 0.5 * (model.n_distinct_tokens + 1)
    )
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("log_counts") - F.col("n_tokens") * log_denominator).alias("base_score"),
        ((F.col("trigram_steps") + F.col("rare_steps")) / LOG_PROB_SCALE).alias(
            "score"
        ),
    )


def open_trie(location: str) -> Trie | None:
    """Memory-map a local trie or read a remote one. Return None if it is missing, as for a shard with no trigrams."""
    filesystem, path = open_location(location)
    if filesystem.get_file_info(path).type == fs.FileType.NotFound:
        return None
    with (
        pa.memory_map(path)
        if filesystem.type_name == "local"
        else filesystem.open_input_file(path)
    ) as file:
        return Trie.from_buffer(file.read_buffer())


def _sum_by_owner(
    owners: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum fixed-point scores by owner (exact in floats). Owners repeat often, so only distinct ones are sorted."""
    encoded = pa.array(owners).dictionary_encode()
    return sum_by_key(
        encoded.dictionary.to_numpy(),
        np.bincount(encoded.indices.to_numpy(), scores).astype(np.int64),
    )


def _score_trigrams(texts: DataFrame, model: LanguageModel, n_tasks: int) -> DataFrame:
    """Shuffle trigrams to their shards for scoring, then aggregate the partial sums for each text."""
    broadcast_symbols = runtime.broadcast(model.symbols)
    broadcast_unigrams = runtime.broadcast(model.unigrams)
    tries_location = storage.join(model.location, TRIES)
    unigram_total = model.unigram_total

    def partition_by_shard(chunk: blocks.Columns) -> pa.RecordBatch:
        order = stable_argsort(sort_keys(np.stack(chunk[:3])))
        *id_columns, owners, n_bigrams = (column.take(order) for column in chunk)
        trigrams = np.stack(id_columns)
        return blocks.pack_by_destination(
            broadcast_symbols.value.shards(trigrams),
            *encoding.pack_trigrams(trigrams),
            owners,
            n_bigrams,
        )

    def get_unigram_probs(ids: np.ndarray, n_bigrams: np.ndarray) -> np.ndarray:
        unigrams = broadcast_unigrams.value
        joined_probs = (n_bigrams + UNIGRAM_PRIOR) / unigram_total
        return np.where(
            ids < len(unigrams), unigrams.take(ids, mode="clip"), joined_probs
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, chunks in blocks.unpack_by_destination(batches):
            trie = open_trie(storage.join(tries_location, trie_file_name(shard)))
            for *packed, owners, n_bigrams in chunks:
                trigrams = encoding.unpack_trigrams(*packed)
                unigrams = get_unigram_probs(trigrams[2], n_bigrams)
                del packed, n_bigrams
                probabilities = (
                    trie.probability(trigrams, unigrams) if trie else unigrams
                )
                owners, scores = _sum_by_owner(
                    owners, np.rint(np.log10(probabilities) * LOG_PROB_SCALE)
                )
                destinations = blocks.hash_partition(owners, n_tasks)
                order = np.argsort(destinations, kind="stable")
                yield blocks.pack_by_destination(
                    destinations[order], owners[order], scores[order]
                )

    def sum_partial_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, chunks in blocks.unpack_by_destination(batches):
            owners = scores = np.empty(0, np.int64)
            for chunk_owners, chunk_scores in chunks:
                owners, scores = sum_by_key(
                    np.r_[owners, chunk_owners], np.r_[scores, chunk_scores]
                )
            yield pa.record_batch({"owner": owners, "trigram_steps": scores})

    joined_ids = model.joined_ids(texts.sparkSession)
    trigram_blocks = encoding.partition_trigrams(
        texts,
        model.symbols,
        joined_ids,
        partition_by_shard,
        lambda df: materialize(df, "trigrams"),
    )
    # Tries are read-only, so Spark can safely split a skewed shard's lookups across several tasks.
    blocks_by_shard = trigram_blocks.hint(
        "rebalance", model.symbols.n_shards, "destination"
    ).sortWithinPartitions("destination")
    partial_scores = runtime.map_batches(
        blocks_by_shard, score_partition, blocks.BLOCK_FIELDS
    )
    scores_by_owner = partial_scores.repartitionById(
        n_tasks, "destination"
    ).sortWithinPartitions("destination")
    return runtime.map_batches(
        scores_by_owner, sum_partial_scores, "owner bigint, trigram_steps bigint"
    )


def _score_words(encoded_texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute word-level score terms. Frequent words are scored during encoding, rare ones by joining word counts.

    Words that share ``RARE`` use Witten-Bell smoothing: each distinct word adds 1 to the weight of unseen words.
    """
    # Shuffle only the owner with each rare word. The text's other columns are joined back after aggregation.
    rare_words = encoded_texts.select("owner", F.explode("rare_words").alias("word"))
    rare_counts = rare_words.join(
        model.word_counts(encoded_texts.sparkSession), "word", "left"
    ).select("owner", "uses")
    count_histogram = (
        rare_counts.repartition("owner")
        .groupBy("owner", "uses")
        .agg(F.count("*").cast("int").alias("n"))
    )

    def weighted_sum(value: Column) -> Column:
        return F.sum(value * F.col("n"))

    n_singletons = int(model.symbols.counts[RARE])
    smoothed_prob = F.coalesce("uses", F.lit(n_singletons + 1)) / (2 * n_singletons + 1)
    within_class_prob = F.when(F.col("uses") >= 2, 1.0).otherwise(smoothed_prob)
    rare_totals = count_histogram.groupBy("owner").agg(
        weighted_sum(F.col("uses").isNotNull().cast("long")).alias("n_rare"),
        weighted_sum(F.log10(F.coalesce("uses", F.lit(0)) + 0.5).cast(BASE_TYPE))
        .cast("double")
        .alias("rare_logs"),
        weighted_sum(
            F.rint(F.log10(within_class_prob) * LOG_PROB_SCALE).cast("long")
        ).alias("rare_steps"),
    )
    return encoded_texts.join(rare_totals, "owner", "left").select(
        "owner",
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.zeroifnull("n_rare")).alias("n_known"),
        (F.col("frequent_logs") + F.zeroifnull("rare_logs")).alias("log_counts"),
        F.zeroifnull("rare_steps").alias("rare_steps"),
    )
