"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. ``sf_dir`` is the directory
containing ``documents.parquet`` and ``benchmark.parquet``. Every stage except the last preserves its input columns.
All stages return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.llm import corpus, decontamination, quality, queries
from pixelfold.llm.jaccard.join import drop_near_duplicates
from pixelfold.llm.secrets.scan import redact_secrets, train_default_filter
from pixelfold.sources.tables import materialize, scratch_tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the default policy, including null and empty texts. Duplicate rows get the same result."""
    return quality.filter_by_policy(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group. Texts without words are kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that overlap a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, corpus.read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with ``<SECRET>`` and adjust ``n_chars`` to match. All rows are kept and nulls stay null."""
    original_length_col = corpus.unique_column_name(docs, "old_length")
    path_col = "source" if "source" in docs.columns else None
    masked_df = redact_secrets(
        docs.withColumn(original_length_col, F.length("text")),
        train_default_filter(docs),
        path_col,
    )
    if "n_chars" in docs.columns:
        masked_df = masked_df.withColumn(
            "n_chars",
            F.col("n_chars")
            + F.nvl(F.length("text") - F.col(original_length_col), F.lit(0)),
        )
    return masked_df.drop(original_length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its ids and position in a 4096-token sequence. Null text yields one EOS token."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_overlaps),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the shared directory.

    Intermediate tables are deleted at the end, even on failure. The final result is kept.
    """
    *cleaning_stages, (final_name, final_stage) = STAGES
    docs = corpus.read_table(spark, sf_dir, "documents")
    with scratch_tables(spark, "corpus-stages") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)
