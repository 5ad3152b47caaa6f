"""Detect exact and approximate benchmark contamination in training documents using spaced-seed hashing.

A spaced seed hashes six words of a short span and ignores the rest (Ma et al., 2002). Documents and benchmark items are
joined on their seeds, and each hit is verified by comparing the surrounding words. Uses only built-in Spark functions.

Words are lowercased runs of Unicode letters, marks and digits. A document overlaps an item if 15 aligned words have at
most 3 mismatches. Shorter items must align in full, with at most 2 mismatches for 12-14 words, 1 for 9-11, and none for
6-8. Items under 6 words are ignored because they match by chance. The masks are lossless: every such overlap has a hit.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.llm import corpus
from pixelfold.sources.tables import materialize, scratch_tables

SEED_MASKS = ("111111", "1110111", "11001001011", "101000101101")
SEED_WORDS = 6
WINDOW_WORDS = 15
WORDS_PER_MISMATCH = 3
# A window containing a hit starts at most this many words before it. The hit's context covers all such windows.
LEFT_CONTEXT_WORDS = WINDOW_WORDS - SEED_WORDS
CONTEXT_WORDS = LEFT_CONTEXT_WORDS + WINDOW_WORDS
# A seed and its context take under 200 bytes. Above this threshold, fall back to a shuffle join.
MAX_BROADCAST_SEEDS = 250_000


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` (overlapping items) and ``longest_overlap`` (in words) per row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Null or empty texts on either side never match, and an
    empty benchmark yields no overlaps. Items with identical words are deduplicated. Documents with duplicate or null
    ids are each evaluated on their own text. Other columns are dropped.
    """
    keyed, key = corpus.with_row_keys(docs.select("doc_id", "text"))
    overlap_stats = (
        _overlaps_by_key(keyed, key, benchmark)
        .groupBy(key)
        .agg(
            F.count("*").alias("n_items"),
            F.max(F.col("item_end") - F.col("item_start")).alias("longest_overlap"),
        )
    )
    return keyed.join(overlap_stats, key, "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        *(
            F.coalesce(name, F.lit(0)).cast("long").alias(name)
            for name in ("n_items", "longest_overlap")
        ),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that :func:`contamination_report` flags as contaminated, preserving all columns."""
    keyed, key = corpus.with_row_keys(docs)
    return corpus.anti_join_sparse(
        keyed, _overlaps_by_key(keyed, key, benchmark).select(key).distinct(), key
    )


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return a materialized table of the longest overlap per ``doc_id`` and benchmark item, as word offsets.

    ``item_start`` to ``item_end`` spans the first through last verified word of one alignment, and ``doc_start`` is
    its start offset in the document. Items with identical words are reported under the smallest ``item_id``.
    """
    items = benchmark.groupBy(_word_hashes().alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    items = items.select(
        F.struct("item_id", F.xxhash64("words")).alias("owner"), "words"
    )
    texts = docs.select(F.col("doc_id").alias("owner"), _word_hashes().alias("words"))
    with scratch_tables(docs.sparkSession, "benchmark-seeds") as store:
        item_seeds = store(_extract_seed_context(_explode_seeds(items), "item"))
        # The Bloom filter drops nearly all corpus seeds before context extraction or any shuffle.
        filtered = corpus.flag_possible_matches(
            _explode_seeds(texts), item_seeds, "seed", "possible"
        ).where("possible")
        doc_seeds = store(_extract_seed_context(filtered, "doc")).withColumnRenamed(
            "doc", "doc_id"
        )
        can_broadcast = item_seeds.count() <= MAX_BROADCAST_SEEDS
        hits = doc_seeds.join(
            F.broadcast(item_seeds) if can_broadcast else item_seeds, "seed"
        )
        return materialize(
            _select_longest_overlaps(_verify_seed_hits(hits)), "benchmark-overlaps"
        )


def _overlaps_by_key(keyed: DataFrame, key: str, benchmark: DataFrame) -> DataFrame:
    return find_overlaps(
        keyed.select(F.col(key).alias("doc_id"), "text"), benchmark
    ).withColumnRenamed("doc_id", key)


def _word_hashes() -> Column:
    words = F.regexp_extract_all(
        F.lower(corpus.sanitize_text()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.transform(words, lambda word: F.hash(word))


def _explode_seeds(texts: DataFrame) -> DataFrame:
    """Explode to one row per word offset and mask, adding ``place`` and ``seed``. A text's rows share its word array."""
    max_start = F.greatest(F.size("words") - SEED_WORDS, F.lit(0))
    df = texts.withColumn("place", F.explode(F.sequence(F.lit(0), max_start)))
    word_cols = {
        f"word_{i}": F.get("words", F.col("place") + i)
        for i in range(max(map(len, SEED_MASKS)))
    }

    def hash_seed(mask: str) -> Column:
        seed_cols = [F.col(name) for name, bit in zip(word_cols, mask) if bit == "1"]
        return F.when(
            seed_cols[-1].isNotNull(), F.xxhash64(F.lit(int(mask, 2)), *seed_cols)
        )

    seeds = df.withColumns(word_cols).select(
        *df.columns, F.explode(F.array(*map(hash_seed, SEED_MASKS))).alias("seed")
    )
    return seeds.where(F.col("seed").isNotNull())


def _extract_seed_context(seeds: DataFrame, side: str) -> DataFrame:
    """Extract the words around each seed, left-padded with nulls for positions before the start of the text."""
    pad_length = F.greatest(LEFT_CONTEXT_WORDS - F.col("place"), F.lit(0))
    context_words = F.slice(
        "words",
        F.col("place") - LEFT_CONTEXT_WORDS + pad_length + 1,
        CONTEXT_WORDS - pad_length,
    )
    padded_context = F.concat(
        F.array_repeat(F.lit(None).cast("int"), pad_length), context_words
    )
    context_df = seeds.select("seed", "owner", "place", padded_context, F.size("words"))
    return context_df.toDF(
        "seed", side, f"{side}_place", f"{side}_context", f"{side}_words"
    )


def _verify_seed_hits(hits: DataFrame) -> DataFrame:
    """Return each window around a hit that is within the mismatch limit, trimmed to its first and last match."""
    comparisons = [
        F.get("doc_context", i) == F.get("item_context", i)
        for i in range(CONTEXT_WORDS)
    ]
    match_masks = hits.select(
        "doc_id",
        "item",
        "item_place",
        (F.col("doc_place") - F.col("item_place")).alias("shift"),
        _to_bitmask([comparison.isNotNull() for comparison in comparisons]).alias(
            "present"
        ),
        _to_bitmask(comparisons).alias("equal"),
        F.least("item_words", F.lit(WINDOW_WORDS)).alias("width"),
    )
    windows = match_masks.withColumn(
        "offset", F.explode(F.lit(list(range(LEFT_CONTEXT_WORDS + 1))))
    )
    windows = windows.withColumns(
        {
            name: F.expr(f"shiftright({name}, offset) & (shiftleft(1, width) - 1)")
            for name in ("present", "equal")
        }
    )
    width = F.col("width")
    equal = F.col("equal")
    start = F.col("item_place") + F.col("offset") - LEFT_CONTEXT_WORDS
    max_mismatches = F.floor((width - SEED_WORDS) / WORDS_PER_MISMATCH)
    return windows.where(
        (F.bit_count("present") == width)
        & (width - F.bit_count(equal) <= max_mismatches)
    ).select(
        "doc_id",
        "item",
        "shift",
        (start + F.bit_count(equal.bitwiseAND(-equal) - 1)).alias("item_start"),
        (start + F.length(F.bin(equal))).alias("item_end"),
    )


def _to_bitmask(conditions: list[Column]) -> Column:
    bits = (
        F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(conditions)
    )
    return functools.reduce(lambda left, right: left.bitwiseOR(right), bits)


def _select_longest_overlaps(windows: DataFrame) -> DataFrame:
    start = F.col("item_start")
    end = F.col("item_end")
    alignments = windows.groupBy("doc_id", "item", "shift").agg(
        F.min(start).alias("item_start"), F.max(end).alias("item_end")
    )
    sort_key = F.struct(
        (start - end).alias("rank"),
        (start + F.col("shift")).alias("doc_start"),
        start,
        end,
    )
    longest = alignments.groupBy("doc_id", "item").agg(F.min(sort_key).alias("best"))
    return longest.select(
        "doc_id", "item.item_id", "best.doc_start", "best.item_start", "best.item_end"
    )
