"""Train the model: count words, count trigrams per shard, aggregate statistics across shards, and build the tries."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelfold import runtime, storage
from pixelfold.batches import create_small_dataframe
from pixelfold.llm import blocks, corpus
from pixelfold.llm.language_model import encoding, model, trie
from pixelfold.llm.language_model.model import LanguageModel, SymbolTable
from pixelfold.llm.text import slices, sum_by_key
from pixelfold.sources.folders import Folder
from pixelfold.sources.tables import Store, read_parquet, scratch_tables

# Building a shard takes about 100 bytes of worker memory per token.
SHARD_TOKENS = 2**21
WORDS_PER_BUCKET = 4096
# Each step materializes its result, so Spark need not keep its shuffle files until the next garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Statistics summed across shards: the number of trigrams and of bigrams with count ``key``, the number of bigrams
# ending in id ``key``, and the continuation count of the bigram formed by skewed word ``previous`` and id ``key``.
TRIGRAMS_BY_COUNT, BIGRAMS_BY_COUNT, BIGRAMS_BY_END, SPREAD_BIGRAMS = range(4)
COUNT_COLUMNS = "kind", "previous", "key", "n"


def train(
    docs: DataFrame,
    location: str,
    frequent_words: int = model.MAX_FREQUENT_WORDS,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Train on every token of every row, and save the model to a new location that all executors can access.

    Null or empty text counts as one end token, and rows are not deduplicated. Empty input gives an empty vocabulary.
    Only ``text`` is read. Every word seen at least twice gets its own id, and at most ``frequent_words`` of them are
    broadcast. Neither that limit nor ``shard_tokens`` affects scores beyond quantisation error.
    """
    if frequent_words < 0:
        raise ValueError("frequent_words must not be negative")
    with runtime.default_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        return _train(docs, location, frequent_words, shard_tokens)


def _train(
    docs: DataFrame, location: str, frequent_words: int, shard_tokens: int
) -> LanguageModel:
    spark = docs.sparkSession
    location = storage.qualify(spark, location)
    texts = docs.select(corpus.sanitize_text())
    word_counts_location = storage.join(location, model.WORD_COUNTS)
    partial_counts = runtime.map_batches(texts, _count_words, model.WORD_COUNT_FIELDS)
    partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")).write.parquet(
        word_counts_location
    )
    word_counts = read_parquet(spark, word_counts_location, model.WORD_COUNT_FIELDS)

    # N tokens have fewer than sqrt(2 N) distinct word counts, which bounds the size of this histogram.
    frequencies, n_words = _to_numpy_columns(
        word_counts.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
    )
    is_rare = (np.cumsum(n_words) > frequent_words) | (frequencies < 2)
    max_rare_count = int(frequencies[is_rare].max(initial=0))
    frequent_counts = word_counts.where(F.col("uses") > max_rare_count).toArrow()
    symbols = SymbolTable.of(
        *_to_numpy_columns(frequent_counts),
        texts.count(),
        int(n_words[frequencies < 2].sum()),
        shard_tokens,
    )
    n_joined = np.where(is_rare & (frequencies >= 2), n_words, 0)
    symbols = replace(
        symbols,
        n_joined_words=int(n_joined.sum()),
        joined_tokens=int(frequencies @ n_joined),
    )

    with scratch_tables(spark, "tallies") as store, runtime.temporary_folder(
        spark, "trigrams"
    ) as folder:
        joined_ids = store(
            _assign_word_ids(
                word_counts.where(F.col("uses").between(2, max_rare_count)), symbols
            )
        )
        symbols = symbols.with_filter(joined_ids)
        trigrams_location = storage.qualify(spark, folder)
        stats = store(
            _count_trigrams(texts, symbols, joined_ids, trigrams_location, store)
        )
        _build_tries(
            stats, symbols, trigrams_location, storage.join(location, model.TRIES)
        )
        bigram_counts = store(_count_bigrams_by_last_word(stats))
        joined_ids.join(bigram_counts, "id").write.parquet(
            storage.join(location, model.JOINED_IDS)
        )
        weights = _to_dense(
            bigram_counts.where(F.col("id") < len(symbols.counts)), len(symbols.counts)
        )
        n_bigrams = bigram_counts.agg(F.sum("n_bigrams")).first()[0] or 0
    weights[model.END :] += model.UNIGRAM_PRIOR
    total = n_bigrams + model.UNIGRAM_PRIOR * (
        len(weights) - model.END + symbols.n_joined_words
    )
    trained_model = LanguageModel(
        location, symbols, weights / total, total, int(n_words[is_rare].sum())
    )
    trained_model.save(spark)
    return trained_model


def _assign_word_ids(words: DataFrame, symbols: SymbolTable) -> DataFrame:
    """Assign each ``word`` an ``id`` after the broadcast ids, interleaving buckets so that few ids are unused."""
    n_buckets = symbols.n_joined_words // WORDS_PER_BUCKET + 1
    bucket = F.pmod("word", F.lit(n_buckets))
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy(bucket).orderBy("word")).cast("long") - 1
    )
    return words.select(
        "word", (len(symbols.counts) + rank_in_bucket * n_buckets + bucket).alias("id")
    )


def _to_numpy_columns(table: pa.Table) -> list[np.ndarray]:
    return [column.to_numpy() for column in table.columns]


def _text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (batch["text"][span] for batch in batches for span in slices(batch["text"]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenized = map(model.tokenize, _text_slices(batches))
    for chunk in blocks.coalesce_chunks(
        (hashes, np.bincount(words.codes, minlength=len(hashes)))
        for words, hashes in tokenized
    ):
        hashes, counts = sum_by_key(*chunk)
        yield pa.record_batch({"word": hashes[counts > 0], "uses": counts[counts > 0]})


def _to_dense(pairs: DataFrame, length: int) -> np.ndarray:
    return np.bincount(*_to_numpy_columns(pairs.toArrow()), minlength=length).astype(
        np.float64
    )


def _empty_trigram_counts() -> trie.NgramCounts:
    return np.empty((3, 0), np.int32), np.empty(0, np.int64)


def _read_trigrams(folder: Folder, shard: int) -> trie.NgramCounts:
    if folder.info(str(shard)).type == fs.FileType.NotFound:
        return _empty_trigram_counts()
    *packed, counts = blocks.unpack(folder.read(str(shard)))
    return encoding.unpack_trigrams(*packed), counts


def _build_count_batch(
    kind: int,
    keys: np.ndarray,
    counts: np.ndarray,
    previous: np.ndarray | int = trie.WILDCARD_ID,
) -> pa.RecordBatch:
    columns = np.broadcast_arrays(kind, previous, keys, counts)
    return pa.record_batch(
        [column.astype(np.int64) for column in columns], list(COUNT_COLUMNS)
    )


def _filter_by_kind(stats: DataFrame, kind: int) -> DataFrame:
    return stats.where(F.col("kind") == kind).select("key", "n")


def _count_bigrams_by_last_word(stats: DataFrame) -> DataFrame:
    """Count the distinct bigrams that end in each ``id``. Unigram probabilities are derived from these counts."""
    partial_counts = _filter_by_kind(stats, BIGRAMS_BY_END).union(
        _filter_by_kind(stats, SPREAD_BIGRAMS).select("key", F.lit(1))
    )
    return partial_counts.groupBy(F.col("key").alias("id")).agg(
        F.sum("n").alias("n_bigrams")
    )


def _compute_discounts(stats: DataFrame) -> list[np.ndarray]:
    skewed_histogram = (
        _filter_by_kind(stats, SPREAD_BIGRAMS)
        .groupBy(F.least("n", F.lit(trie.HIGH_COUNT)))
        .count()
    )
    histograms = _filter_by_kind(stats, TRIGRAMS_BY_COUNT), _filter_by_kind(
        stats, BIGRAMS_BY_COUNT
    ).union(skewed_histogram)
    return [
        trie.estimate_discounts(_to_dense(histogram, trie.HIGH_COUNT + 1))
        for histogram in histograms
    ]


def _count_trigrams(
    texts: DataFrame,
    symbols: SymbolTable,
    joined_ids: DataFrame,
    location: str,
    store: Store,
) -> DataFrame:
    """Return corpus-wide n-gram statistics. Evaluating them also writes each shard's trigram counts to ``location``."""
    broadcast_symbols = runtime.broadcast(symbols)

    def partition_by_shard(chunk: blocks.Columns) -> pa.RecordBatch:
        trigrams, counts = trie.count_paths(np.stack(chunk[:3]))
        return blocks.pack_by_destination(
            broadcast_symbols.value.shards(trigrams),
            *encoding.pack_trigrams(trigrams),
            counts,
        )

    def merge_shard_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        folder = Folder(location)
        count_bins = np.arange(trie.HIGH_COUNT + 1)
        for shard, chunks in blocks.unpack_by_destination(batches):
            trigrams, counts = _empty_trigram_counts()
            for *packed, chunk_counts in chunks:
                trigrams = np.hstack([trigrams, encoding.unpack_trigrams(*packed)])
                trigrams, counts = trie.sum_by_path(
                    trigrams, np.r_[counts, chunk_counts]
                )
            # Safe to retry: every task attempt writes the same bytes, and the write is atomic.
            folder.write(
                str(shard), [blocks.pack(*encoding.pack_trigrams(trigrams), counts)]
            )
            (previous, _, words), continuations = trie.continuation_counts(trigrams)
            is_skewed = broadcast_symbols.value.is_spread(previous)
            yield _build_count_batch(
                TRIGRAMS_BY_COUNT, count_bins, trie.counts_of_counts(counts)
            )
            yield _build_count_batch(
                BIGRAMS_BY_COUNT,
                count_bins,
                trie.counts_of_counts(continuations[~is_skewed]),
            )
            yield _build_count_batch(
                BIGRAMS_BY_END, *np.unique(words[~is_skewed], return_counts=True)
            )
            yield _build_count_batch(
                SPREAD_BIGRAMS,
                words[is_skewed],
                continuations[is_skewed],
                previous[is_skewed],
            )

    texts = texts.select(F.lit(0).cast("byte").alias("owner"), "text")
    joined_ids = joined_ids.withColumn("n_bigrams", F.lit(0))
    trigram_blocks = encoding.partition_trigrams(
        texts, symbols, joined_ids, partition_by_shard, store
    )
    blocks_by_shard = trigram_blocks.repartitionById(
        symbols.n_shards, "destination"
    ).sortWithinPartitions("destination")
    shard_stats = runtime.map_batches(
        blocks_by_shard,
        merge_shard_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )
    return shard_stats.groupBy("kind", "previous", "key").agg(F.sum("n").alias("n"))


def _build_tries(
    stats: DataFrame, symbols: SymbolTable, trigrams_location: str, location: str
) -> None:
    """Write each shard's trie using global discounts. A skewed word's bigrams are replicated to all of its shards."""
    spark = stats.sparkSession
    broadcast_symbols = runtime.broadcast(symbols)
    discounts = _compute_discounts(stats)

    def build_shard(
        shard: int, previous: np.ndarray, words: np.ndarray, global_counts: np.ndarray
    ) -> None:
        trigrams, counts = _read_trigrams(Folder(trigrams_location), shard)
        bigrams, continuations = trie.continuation_counts(trigrams)
        is_local = ~broadcast_symbols.value.is_spread(bigrams[0])
        bigrams = np.hstack(
            [bigrams[:, is_local], trie.to_trigrams(trie.WILDCARD_ID, previous, words)]
        )
        bigrams, continuations = trie.sum_by_path(
            bigrams, np.r_[continuations[is_local], global_counts]
        )
        if len(continuations):
            shard_trie = trie.Trie.estimate(
                (trigrams, counts), (bigrams, continuations), discounts
            )
            Folder(location).write(model.trie_file_name(shard), [shard_trie.to_bytes()])

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            table = pa.Table.from_batches(batch_list)
            for shard in table["shard"].unique().to_pylist():
                build_shard(
                    shard,
                    *_to_numpy_columns(
                        table.filter(pc.field("shard") == shard).drop_null()
                    )[1:],
                )
                yield pa.record_batch({"shard": [shard]})

    skewed_ids, shards = symbols.spread_shards()
    shard_lookup = F.broadcast(
        create_small_dataframe(
            spark, "previous bigint, shard int", previous=skewed_ids, shard=shards
        )
    )
    skewed_bigrams = stats.where(F.col("kind") == SPREAD_BIGRAMS).join(
        shard_lookup, "previous"
    )
    # Add a placeholder row with a null bigram per shard, so that shards without skewed words are built too.
    placeholders = spark.range(symbols.n_shards).select(
        F.col("id").cast("int").alias("shard")
    )
    shard_inputs = placeholders.unionByName(
        skewed_bigrams, allowMissingColumns=True
    ).select("shard", "previous", "key", "n")
    with runtime.default_settings(spark):
        runtime.map_batches(
            shard_inputs.repartitionById(symbols.n_shards, "shard"),
            build_partition,
            "shard bigint",
        ).count()
