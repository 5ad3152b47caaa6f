"""Train the secret filter and use it to scan or redact a corpus."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.llm import blocks, corpus
from pixelfold.llm.secrets import findings
from pixelfold.llm.secrets.findings import Finding, extract_features, find_candidates
from pixelfold.llm.secrets.forest import Forest, fit_forest
from pixelfold.llm.secrets.starter import CODE_WORDS, generate_synthetic_findings
from pixelfold.llm.spans import Span, replace_spans
from pixelfold.llm.text import slices, split_words

DICTIONARY_WORDS = 20_000
MAX_FINDINGS = 100_000
THRESHOLD = 0.5

_REPORT_FIELDS = "n_candidates bigint, secrets array<struct<kind: string, start: bigint, end: bigint, score: double>>"


@dataclass(frozen=True)
class SecretFilter:
    """Classifier that flags a candidate as a secret when its probability is at least ``threshold``."""

    forest: Forest
    dictionary: frozenset[str]
    threshold: float = THRESHOLD

    @property
    def nbytes(self) -> int:
        return self.forest.nbytes + sum(map(len, self.dictionary))

    def probabilities(self, candidates: Sequence[Finding]) -> list[float]:
        feature_rows = [
            list(extract_features(finding, self.dictionary).values())
            for finding in candidates
        ]
        return (
            self.forest.probabilities(np.array(feature_rows, np.float64)).tolist()
            if feature_rows
            else []
        )

    def scan(
        self, texts: list[str], paths: list[str]
    ) -> Iterator[tuple[int, list[tuple[Span, float]]]]:
        """Yield each text's candidate count and its detected secrets as (span, probability) pairs."""
        spans_by_doc = [find_candidates(text) for text in texts]
        candidates = [
            Finding.at(text, span, path)
            for text, path, spans in zip(texts, paths, spans_by_doc)
            for span in spans
        ]
        scores = iter(self.probabilities(candidates))
        for spans in spans_by_doc:
            scored_spans = zip(spans, itertools.islice(scores, len(spans)))
            yield len(spans), [
                (span, score) for span, score in scored_spans if score >= self.threshold
            ]


def train_filter(
    labelled_df: DataFrame, dictionary: Sequence[str], max_findings: int = MAX_FINDINGS
) -> SecretFilter:
    """Train a filter on up to ``max_findings`` rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Duplicate rows and rows with a null value or label are dropped. Other nulls are treated as empty strings.
    """
    vocabulary = frozenset(
        [
            *dictionary,
            *CODE_WORDS,
            *findings.SECRET_KEYWORDS,
            *findings.PLACEHOLDER_WORDS,
        ]
    )

    def featurize(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            features = extract_features(
                Finding(*(row[name] or "" for name in Finding._fields)), vocabulary
            )
            yield {
                "features": [float(value) for value in features.values()],
                "label": float(row["is_secret"]),
            }

    columns = *Finding._fields, "is_secret"
    valid_df = (
        labelled_df.select(*columns).dropna(subset=["value", "is_secret"]).distinct()
    )
    # Bootstrap sampling depends on partitioning and row order, so fix both to make training reproducible.
    row_hash = F.xxhash64(*columns)
    sample_df = (
        valid_df.orderBy(row_hash)
        .limit(max_findings)
        .coalesce(1)
        .sortWithinPartitions(row_hash)
    )
    with runtime.cached(
        runtime.map_records(
            sample_df, featurize, "features array<double>, label double"
        )
    ) as train_df:
        if train_df.isEmpty():
            raise ValueError("there are no labelled findings to learn from")
        return SecretFilter(
            Forest.of(labelled_df.sparkSession, fit_forest(train_df)), vocabulary
        )


def train_default_filter(docs: DataFrame) -> SecretFilter:
    """Train a filter on synthetic findings, using the most frequent words in ``docs`` as its dictionary."""
    dictionary = frequent_words(docs)
    return train_filter(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def frequent_words(docs: DataFrame, n_words: int = DICTIONARY_WORDS) -> list[str]:
    """Return the most frequent words of 4 to 16 ASCII letters in the corpus, breaking ties alphabetically."""
    counts_df = runtime.map_batches(
        docs.select(corpus.sanitize_text()), _count_words, "word string, uses bigint"
    )
    top_df = (
        counts_df.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(F.desc("uses"), "word")
        .limit(n_words)
    )
    with runtime.default_settings(docs.sparkSession):
        return top_df.toArrow()["word"].to_pylist()


def find_secrets(
    docs: DataFrame, secret_filter: SecretFilter, path_col: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_candidates``, ``n_secrets`` and ``secrets`` (kind, start, end, score) for each row.

    The report never contains secret values. Runs as a single scan with no shuffle. Null or empty text has no
    candidates, and a null path is treated as empty. Duplicate rows and null ids are kept; other columns are dropped.
    """
    broadcast_filter = runtime.broadcast(secret_filter)

    def scan_batch(texts: pa.Array, paths: pa.Array) -> dict:
        counts, secrets = zip(
            *broadcast_filter.value.scan(texts.to_pylist(), paths.to_pylist())
        )
        return {
            "n_candidates": counts,
            "secrets": [
                [(*span, score) for span, score in matches] for matches in secrets
            ],
        }

    scan_result = corpus.text_udf(scan_batch, _REPORT_FIELDS)(
        corpus.sanitize_text(), _path(path_col)
    )
    n_secrets = F.size("found.secrets").cast("long").alias("n_secrets")
    scanned_df = docs.select("doc_id", scan_result.alias("found"))
    return scanned_df.select("doc_id", "found.n_candidates", n_secrets, "found.secrets")


def redact_secrets(
    docs: DataFrame, secret_filter: SecretFilter, path_col: str | None = None
) -> DataFrame:
    """Replace each secret in ``text`` with ``<SECRET>``, keeping all rows and columns. Null text stays null."""
    broadcast_filter = runtime.broadcast(secret_filter)

    def redact_batch(texts: pa.Array, paths: pa.Array) -> dict:
        texts = texts.to_pylist()
        scan_results = broadcast_filter.value.scan(texts, paths.to_pylist())
        secret_spans = (
            [span._replace(kind="secret") for span, _ in secrets]
            for _, secrets in scan_results
        )
        return {"text": list(map(replace_spans, texts, secret_spans))}

    redacted_text = corpus.text_udf(redact_batch, "text string")(
        corpus.sanitize_text(), _path(path_col)
    )["text"]
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted_text))


def _path(path_col: str | None) -> Column:
    return (
        F.coalesce(F.make_valid_utf8(F.col(path_col).cast("string")), F.lit(""))
        if path_col
        else F.lit("")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count(texts: pa.Array) -> pa.Table:
        words = split_words(texts)
        tokens = pc.ascii_lower(pc.ascii_trim(words.distinct, ".,;:!?\"'()")).cast(
            pa.string()
        )
        lengths = pc.binary_length(tokens).to_numpy()
        mask = (
            np.asarray(pc.ascii_is_alpha(tokens))
            & (lengths >= findings.MIN_WORD)
            & (lengths <= findings.MAX_WORD)
        )
        return pa.table(
            {"word": tokens, "uses": np.bincount(words.codes, minlength=len(tokens))}
        ).filter(mask)

    for tables in blocks.batch_by_size(
        (
            count(batch["text"][chunk])
            for batch in batches
            for chunk in slices(batch["text"])
        ),
        len,
    ):
        totals = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("uses", "sum")])
        )
        yield from totals.select(["word", "uses_sum"]).rename_columns(
            ["word", "uses"]
        ).to_batches()
