"""Deduplicate passages across a corpus using sliding windows (spans) of sentences.

Each sentence starts one span and ends another, so a duplicated passage is covered end to end. Spans are hashed and
joined across the corpus. The first occurrence of a span, ordered by ``doc_id`` and then position, is kept; every
sentence covered by a later occurrence is removed. Only fingerprints and the texts that need edits are shuffled.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.batches import arrow_schema
from pixelfold.llm import corpus
from pixelfold.llm.text import lengths_to_offsets, iter_keyed_slices, run_offsets
from pixelfold.sources.tables import materialize, scratch_tables

# Sentences with more words than this, e.g. in unpunctuated transcripts, are split into chunks.
LONG_SENTENCE_WORDS = 40
# Split after each word whose hash is the minimum within this many words on either side (every seventh on average).
SPLIT_NEIGHBOURS = 3

# A sentence ends at a newline, or at terminal punctuation followed by whitespace. It includes trailing whitespace.
_SENTENCE_END = re.compile(r"[.!?\n。！？](?:(?<=[\n。！？])|[\"')\]”’»]{0,3}\s)\s*")
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_SPAN_FIELDS = "owner bigint, first int, stop int, fingerprint bigint, n_words int, seen_in_text boolean"


@dataclass(frozen=True)
class SpanRule:
    """Size thresholds for deduplication spans.

    A span is the shortest window with at least ``sentences`` sentences and ``min_words`` words, or with at least
    ``enough_words`` words. ``min_words`` prevents chance matches on short phrases such as "Yes. No. Thanks.", while
    ``enough_words`` allows a passage of one or two long sentences to match.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_words, self.enough_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")

    def spans(self, word_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, unique span bounds, given the word offset of each sentence boundary."""
        n_sentences = len(word_offsets) - 1
        indices = np.arange(n_sentences)
        stops = self._stops(word_offsets)
        starts = n_sentences - self._stops(word_offsets[-1] - word_offsets[::-1])[::-1]
        starts = np.r_[indices, starts]
        stops = np.r_[stops, indices + 1]
        encoded_spans = (starts * len(word_offsets) + stops)[
            (starts >= 0) & (stops <= n_sentences)
        ]
        encoded_spans.sort()
        return np.divmod(
            encoded_spans[run_offsets(encoded_spans)[:-1]], len(word_offsets)
        )

    def _stops(self, word_offsets: np.ndarray) -> np.ndarray:
        def find_stops(n_words: int) -> np.ndarray:
            return np.searchsorted(word_offsets, word_offsets[:-1] + n_words)

        sentence_stops = np.arange(len(word_offsets) - 1) + self.sentences
        return np.minimum(
            np.maximum(sentence_stops, find_stops(self.min_words)),
            find_stops(self.enough_words),
        )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans from ``text`` and add ``n_removed_sentences`` and ``n_removed_chars``.

    All rows and columns are kept. Matching ignores case and whitespace differences; the remaining text is preserved
    exactly. Null texts and texts shorter than one span are unchanged. Among duplicate rows, one keeps its text. Rows
    with a null id are ordered last. Existing columns with the same names as the two counts are overwritten.
    """
    keyed_df, key_col = corpus.with_row_keys(docs)
    cuts = corpus.unique_column_name(keyed_df, "cuts")
    result_col = corpus.unique_column_name(keyed_df, "result")
    with scratch_tables(docs.sparkSession, "sentence-spans") as write_scratch:
        spans_df = write_scratch(
            _extract_spans(keyed_df.select(key_col, corpus.sanitize_text()), rule)
        )
        first_in_doc_df = spans_df.where("NOT seen_in_text")
        # Materialize this side so AQE can split skewed partitions when many documents share a span.
        first_seen_df = write_scratch(_find_first_occurrences(first_in_doc_df))
        cross_doc_dups_df = first_in_doc_df.join(
            first_seen_df, ["fingerprint", "n_words"]
        ).where("owner != origin")
        dups_df = cross_doc_dups_df.drop("origin").unionByName(
            spans_df.where("seen_in_text")
        )
        removals_df = dups_df.groupBy(F.col("owner").alias(key_col)).agg(
            F.collect_list(F.array("first", "stop")).alias(cuts)
        )
        removals_df = materialize(removals_df, "repeated-spans")

    remove_udf = corpus.text_udf(
        _remove_spans, "text string, n_removed_sentences bigint, n_removed_chars bigint"
    )
    result_df = corpus.left_join_sparse(keyed_df, removals_df, key_col).withColumn(
        result_col, remove_udf(corpus.sanitize_text(), F.col(cuts))
    )
    text = F.when(F.col(cuts).isNull(), F.col("text")).otherwise(
        F.col(result_col)["text"]
    )
    counts = {
        name: F.col(result_col)[name]
        for name in ("n_removed_sentences", "n_removed_chars")
    }
    return result_df.withColumns({"text": text} | counts).drop(
        key_col, cuts, result_col
    )


def split_sentences(text: str) -> list[str]:
    """Split text into sentences that concatenate back to the original."""
    ends = [match.end() for match in _SENTENCE_END.finditer(text)]
    sentences = []
    for start, end in zip([0, *ends], [*ends, len(text)]):
        if end - start > 2 * LONG_SENTENCE_WORDS:
            sentences += _split_long_sentence(text[start:end])
        elif start < end:
            sentences.append(text[start:end])
    return sentences


def _split_long_sentence(sentence: str) -> list[str]:
    """Split a long sentence with content-defined chunking, so a passage splits the same way wherever it appears."""
    words = sentence.lower().encode().split()
    if len(words) <= LONG_SENTENCE_WORDS:
        return [sentence]
    rolling_min = hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    for _ in range(2 * SPLIT_NEIGHBOURS):
        rolling_min = np.minimum(rolling_min[:-1], rolling_min[1:])
    boundary_indices = (
        np.flatnonzero(hashes[SPLIT_NEIGHBOURS:-SPLIT_NEIGHBOURS] == rolling_min)
        + SPLIT_NEIGHBOURS
    )
    encoded = sentence.encode()
    is_space = _IS_SPACE.take(np.frombuffer(b" " + encoded, np.uint8))
    split_offsets = np.flatnonzero(is_space[:-1] > is_space[1:])[
        boundary_indices + 1
    ].tolist()
    return [
        encoded[start:end].decode()
        for start, end in zip([0, *split_offsets], [*split_offsets, len(encoded)])
    ]


def _extract_spans(texts: DataFrame, rule: SpanRule) -> DataFrame:
    schema = arrow_schema(_SPAN_FIELDS)

    def to_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, batch_texts in iter_keyed_slices(batches):
            yield pa.RecordBatch.from_pydict(
                _extract_batch_spans(keys, batch_texts.to_pylist(), rule), schema
            )

    return runtime.map_batches(texts, to_spans, _SPAN_FIELDS)


def _extract_batch_spans(
    keys: np.ndarray, texts: list[str], rule: SpanRule
) -> dict[str, np.ndarray]:
    sentences = [split_sentences(text) for text in texts]
    normalized = [
        b" ".join(sentence.lower().encode().split())
        for doc in sentences
        for sentence in doc
    ]
    digests = b"".join(map(xxhash.xxh3_64_digest, normalized))
    word_offsets = lengths_to_offsets(
        np.array(
            [sentence.count(b" ") + bool(sentence) for sentence in normalized], np.int64
        )
    )
    doc_offsets = lengths_to_offsets(np.array(list(map(len, sentences))))

    starts, stops = rule.spans(word_offsets)
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    within_doc = stops <= doc_offsets[doc_indices + 1]
    starts, stops, doc_indices = (
        starts[within_doc],
        stops[within_doc],
        doc_indices[within_doc],
    )

    span_digests = (
        digests[8 * start : 8 * stop]
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    fingerprints = np.fromiter(
        map(xxhash.xxh3_64_intdigest, span_digests), np.uint64
    ).view(np.int64)
    order = np.argsort(fingerprints, kind="stable")
    seen_in_text = np.zeros(len(order), bool)
    seen_in_text[order[1:]] = (np.diff(fingerprints[order]) == 0) & (
        np.diff(doc_indices[order]) == 0
    )
    # Duplicates within a document need no join, so merge overlapping ones into a single row.
    dup_indices = np.flatnonzero(seen_in_text)
    keep_mask = ~seen_in_text
    group_offsets = run_offsets(
        np.cumsum(starts[dup_indices] >= np.r_[0, stops[dup_indices]][:-1])
    )
    first_in_group = dup_indices[group_offsets[:-1]]
    stops[first_in_group], keep_mask[first_in_group] = (
        stops[dup_indices[group_offsets[1:] - 1]],
        True,
    )
    columns = {
        "owner": keys[doc_indices],
        "first": starts - doc_offsets[doc_indices],
        "stop": stops - doc_offsets[doc_indices],
        "fingerprint": fingerprints,
        "n_words": word_offsets[stops] - word_offsets[starts],
        "seen_in_text": seen_in_text,
    }
    return {name: column[keep_mask] for name, column in columns.items()}


def _find_first_occurrences(spans_df: DataFrame) -> DataFrame:
    """Return the first document key for each span that occurs more than once."""
    counts_df = spans_df.groupBy("fingerprint", "n_words").agg(
        F.min("owner").alias("origin"), F.count("*").alias("uses")
    )
    return counts_df.where(F.col("uses") > 1).drop("uses")


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> dict[str, list]:
    result = {
        "text": [None] * len(texts),
        "n_removed_sentences": [0] * len(texts),
        "n_removed_chars": [0] * len(texts),
    }
    for i in np.flatnonzero(cuts.is_valid()):
        text = texts[i].as_py()
        sentences, bounds = split_sentences(text), cuts[i].values.flatten().to_numpy()
        start_counts, stop_counts = (
            np.bincount(bounds[side::2], minlength=len(sentences) + 1)
            for side in (0, 1)
        )
        is_duplicate = np.cumsum(start_counts - stop_counts) > 0
        result["text"][i] = deduped = "".join(
            itertools.compress(sentences, (~is_duplicate).tolist())
        )
        result["n_removed_sentences"][i], result["n_removed_chars"][i] = (
            is_duplicate.sum(),
            len(text) - len(deduped),
        )
    return result
