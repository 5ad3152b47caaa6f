"""Queries that run each operator with its production settings on the tables in a data directory.

The directory contains ``documents.parquet`` (doc_id, text, ...), ``labels.parquet`` (doc_id, toxic, ...) and
``benchmark.parquet`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.llm import (
    corpus,
    decontamination,
    packing,
    personal_data,
    quality,
    sentence_dedup,
    sharding,
)
from pixelfold.llm.jaccard.join import similarity_groups
from pixelfold.llm.language_model import scoring as language_scoring
from pixelfold.llm.language_model import training as language_training
from pixelfold.llm.secrets.scan import find_secrets, train_default_filter
from pixelfold.llm.tokenization import Vocabulary
from pixelfold.llm.toxicity import training as toxicity_training
from pixelfold.llm.toxicity.scoring import score_toxicity
from pixelfold.sources.tables import materialize

N_SHARDS = 40
BASE_KINDS = ("email", "ip", "card", "phone")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask and whether it passes the standard policy (``kept``).

    ``base_failed`` flags documents that fail even the minimal policy: under 50 words, or over half in repeated phrases.
    """
    ledger = materialize(
        quality.build_ledger(_read_documents(spark, data_dir)), "quality-ledger"
    )
    evaluated = quality.apply_policy(ledger).withColumn(
        "base_failed", ~quality.MINIMAL_POLICY.keeps(F.col("failures"))
    )
    leading_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    return evaluated.select(*leading_cols, *evaluated.drop(*leading_cols).columns)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate secret count and the spans that the random forest classifies as real secrets."""
    docs = _read_documents(spark, data_dir)
    return find_secrets(
        docs, train_default_filter(docs), "source" if "source" in docs.columns else None
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels in the ``held_out`` fold (25%) are excluded from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, n_folds=4)
    model = toxicity_training.train(
        docs, corpus.read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_hostile_clauses"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps any benchmark items, how many, and the longest overlap in words."""
    benchmark = corpus.read_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(
        _read_documents(spark, data_dir), benchmark
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained without the ``held_out`` fold (20%)."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, n_folds=5)
    model = language_training.train(
        docs.where(~held_out), runtime.new_temp_location(spark, "language-model")
    )
    train_tokens = F.lit(model.symbols.n_tokens).cast("long").alias("train_tokens")
    scored = language_scoring.score(docs, model).withColumn("held_out", held_out)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 40 shuffled shards with equal row counts, and return a manifest of the written rows."""
    shards = sharding.write_shards(
        _read_documents(spark, data_dir),
        runtime.new_temp_location(spark, "shards"),
        N_SHARDS,
    )
    return shards.select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of the four base PII kinds, a hash of their spans, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return personal_data.find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 4096-token sequences, and return each piece's position and token id checksum."""
    return pack_with_checksums(_read_documents(spark, data_dir)).drop("ids")


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack the given documents and return the columns of :func:`packed_pieces`, followed by ``ids``."""
    return packing.pack_documents(docs, Vocabulary.load(docs.sparkSession)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "ids",
    )


def deduplicated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without previously seen passages, and the removed sentence and character counts."""
    deduplicated = sentence_dedup.remove_repeated_spans(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_removed_sentences", "n_removed_chars", "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and the smallest id in its near-duplicate group.

    Groups are connected components at a Jaccard similarity threshold of 0.75.
    """
    return similarity_groups(_read_documents(spark, data_dir))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` as a string. A null id is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read_table(spark, data_dir, "documents")


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )
