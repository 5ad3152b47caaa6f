"""Learn insult weights and calibrate clause strengths to probabilities, using labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.batches import from_matrix, to_matrix
from pixelfold.llm import corpus
from pixelfold.llm.shingles import shingle_sets
from pixelfold.llm.text import (
    lengths_to_offsets,
    iter_keyed_slices,
    concat_ranges,
    run_offsets,
)
from pixelfold.llm.toxicity.lexicon import Lexicon, extract_terms, tokenize
from pixelfold.llm.toxicity.scoring import (
    PRIOR_COEFFICIENTS,
    Evidence,
    ToxicityModel,
    logistic,
)
from pixelfold.sources.tables import scratch_tables

MAX_EXAMPLES = 20_000
MAX_TERMS = 50_000
N_FOLDS = 4
# A term is an insult if both its normalized lift, (toxic rate - base rate) / (1 - base rate), and its log-likelihood
# ratio against the base rate reach these thresholds.
MIN_LIFT = 0.5
MIN_LOG_RATIO = 8.0
# Within an example, a stem is counted once per distinct word that starts with it, up to this limit.
MAX_FORMS = 3
PRIOR_PRECISION = 0.1

# Examples are counted per group, where group = 2 * fold + label.
_GROUPS = [f"group_{index}" for index in range(2 * N_FOLDS)]


def train(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit on a hash-based sample of at most ``max_examples`` documents listed in ``labels`` (``doc_id``, ``toxic``).

    Null labels are ignored, and a document with conflicting labels is treated as toxic. Exact duplicates and most near
    duplicates count once. Returns the untrained model unless both classes are present.
    """
    runtime.check_broadcast_size(32 * max_examples, "the sample of labels")
    with scratch_tables(docs.sparkSession, "toxicity-examples") as materialize:
        examples = materialize(_sample_examples(docs, labels, max_examples))
        group_sizes = np.zeros(2 * N_FOLDS)
        for group, count in examples.groupBy("group").count().collect():
            group_sizes[group] = count
        if not (group_sizes[0::2].sum() and group_sizes[1::2].sum()):
            return ToxicityModel()
        term_counts = _TermCounts.gather(examples, group_sizes.reshape(N_FOLDS, 2))
        # Score examples with out-of-fold lexicons. Otherwise, leakage would make spurious terms look reliable.
        fold_lexicons = [
            term_counts.lexicon(np.arange(N_FOLDS) != fold) for fold in range(N_FOLDS)
        ]
        coefficients = _calibrate(*_build_features(examples, fold_lexicons))
    return ToxicityModel(term_counts.lexicon(np.ones(N_FOLDS, bool)), coefficients)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``group`` and ``text`` rows. The minimum shingle hash identifies near duplicates and assigns the fold."""

    def compute_minhash(texts: pa.Array) -> dict:
        return {
            "family": [
                int(shingles[0]) >> 1 if len(shingles) else 0
                for shingles in shingle_sets(texts)
            ]
        }

    doc_labels = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", corpus.sanitize_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = texts.withColumn(
        "family", corpus.text_udf(compute_minhash, "family bigint")("text")["family"]
    )
    deduplicated = texts.groupBy("family", "toxic").agg(F.min("text").alias("text"))
    return deduplicated.select(
        (2 * (F.col("family") % N_FOLDS) + F.col("toxic")).alias("group"), "text"
    )


@dataclass(frozen=True)
class _TermCounts:
    """Term counts and example counts, by fold and label."""

    terms: list[str]
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def gather(cls, examples: DataFrame, sizes: np.ndarray) -> _TermCounts:
        partials = runtime.map_batches(
            examples,
            _count_terms,
            "term string, " + ", ".join(f"{g} int" for g in _GROUPS),
        )
        totals = partials.groupBy("term").agg(
            *(F.sum(group).alias(group) for group in _GROUPS)
        )
        n_clean, n_toxic = (sum(map(F.col, _GROUPS[label::2])) for label in (0, 1))
        # Keep only terms that could meet the thresholds with one of the folds held out.
        min_clean = n_clean - F.greatest(*_GROUPS[0::2])
        candidates = totals.where((n_toxic >= 3) & (n_toxic > min_clean))
        top_terms = (
            candidates.orderBy(F.desc(n_toxic / (min_clean + 1)), "term")
            .limit(MAX_TERMS)
            .toArrow()
        )
        counts = np.column_stack([top_terms[group].to_numpy() for group in _GROUPS])
        return cls(top_terms["term"].to_pylist(), counts.reshape(-1, N_FOLDS, 2), sizes)

    def lexicon(self, fold_mask: np.ndarray) -> Lexicon:
        n_clean, n_toxic = self.counts[:, fold_mask].sum(axis=1).T
        base_rate = (self.sizes[fold_mask, 1].sum() + 0.5) / (
            self.sizes[fold_mask].sum() + 1
        )
        rate = (n_toxic + 0.5 * base_rate) / (n_toxic + n_clean + 0.5)
        log_ratio = n_toxic * np.log(rate / base_rate) + n_clean * np.log(
            (1 - rate) / (1 - base_rate)
        )
        lift = (rate - base_rate) / (1 - base_rate)
        selected = np.flatnonzero((lift >= MIN_LIFT) & (log_ratio >= MIN_LOG_RATIO))
        return Lexicon(
            {self.terms[index]: float(lift[index] ** 4) for index in selected}
        )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for groups, texts in iter_keyed_slices(batches):
        tokens = tokenize(texts)
        word_indices, terms = extract_terms(tokens.distinct)
        terms = terms.dictionary_encode()
        word_codes, doc_indices = np.divmod(
            _distinct(tokens.codes * np.int64(len(texts)) + tokens.owners), len(texts)
        )
        doc_freqs = np.bincount(word_codes, minlength=len(tokens.distinct))
        doc_indices = doc_indices[
            concat_ranges(
                lengths_to_offsets(doc_freqs)[word_indices], doc_freqs[word_indices]
            )
        ]
        term_codes = np.repeat(
            terms.indices.to_numpy().astype(np.int64), doc_freqs[word_indices]
        )
        term_doc_pairs, n_forms = np.unique(
            term_codes * len(texts) + doc_indices, return_counts=True
        )
        (term_codes, doc_indices), n_terms = np.divmod(term_doc_pairs, len(texts)), len(
            terms.dictionary
        )
        flat_indices = groups[doc_indices] * n_terms + term_codes
        counts = np.bincount(
            flat_indices, np.minimum(n_forms, MAX_FORMS), len(_GROUPS) * n_terms
        ).astype(np.int32)
        yield pa.record_batch(
            [terms.dictionary, *counts.reshape(len(_GROUPS), n_terms)],
            ["term", *_GROUPS],
        )


def _build_features(
    examples: DataFrame, fold_lexicons: list[Lexicon]
) -> tuple[np.ndarray, np.ndarray]:
    def extract_features(texts: pa.Array, groups: pa.Array) -> dict:
        folds = groups.to_numpy() // 2
        features = np.empty((len(texts), len(PRIOR_COEFFICIENTS)))
        for fold in np.unique(folds):
            features[folds == fold] = Evidence.gather(
                texts.filter(folds == fold), fold_lexicons[fold]
            ).features
        return {"features": from_matrix(features)}

    features_col = corpus.text_udf(extract_features, "features array<double>")(
        "text", "group"
    )["features"]
    table = examples.select(features_col.alias("features"), "group").toArrow()
    features = to_matrix(table["features"])
    labels = table["group"].to_numpy() % 2
    order = np.lexsort([*features.T, labels])
    return features[order], labels[order]


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized towards the prior, using Newton's method with step halving."""
    prior = np.array(PRIOR_COEFFICIENTS)

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + PRIOR_PRECISION / 2 * ((weights - prior) ** 2).sum()

    coefficients = prior
    for _ in range(30):
        predicted = logistic(features @ coefficients)
        gradient = features.T @ (predicted - labels) + PRIOR_PRECISION * (
            coefficients - prior
        )
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + PRIOR_PRECISION * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = min(
            (coefficients - step / 2**halvings for halvings in range(8)), key=loss
        )
    return tuple(coefficients.tolist())
