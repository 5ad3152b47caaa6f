"""Convert a document's clause strengths into a toxicity probability."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.llm import corpus
from pixelfold.llm.toxicity.grammar import TRIGGERS, Symbol, clause_machine
from pixelfold.llm.toxicity.lexicon import Lexicon, tokenize

THRESHOLD = 0.3
# Untrained coefficients for Evidence.features: intercept, total strength, density and worst-clause strength.
PRIOR_COEFFICIENTS = (-4.0, 1.5, 6.0, 2.0)


@dataclass(frozen=True)
class Evidence:
    """Hostile-clause statistics for each text in a batch."""

    n_tokens: np.ndarray
    n_clauses: np.ndarray
    total_strength: np.ndarray
    top_strength: np.ndarray
    worst_clauses: list[str | None]

    @classmethod
    def gather(cls, texts: pa.Array, lexicon: Lexicon) -> Evidence:
        tokens = tokenize(texts)
        symbols, weights = lexicon.read(tokens.distinct)
        symbols = symbols[tokens.codes]
        transducer = clause_machine()
        ends = np.flatnonzero(symbols == Symbol.END)
        bounds = np.sort(np.r_[tokens.bounds, ends, ends + 1])
        clauses = np.unique(
            np.searchsorted(bounds, np.flatnonzero(np.isin(symbols, TRIGGERS)), "right")
            - 1
        )
        evidence = cls(
            tokens.counts,
            np.zeros(len(texts), int),
            *np.zeros((2, len(texts))),
            [None] * len(texts),
        )
        doc_indices = np.searchsorted(tokens.bounds, bounds[clauses], "right") - 1
        for doc_index, clause in zip(
            doc_indices, map(slice, bounds[clauses], bounds[clauses + 1])
        ):
            strength = transducer.strength(
                symbols[clause].tolist(), weights[tokens.codes[clause]].tolist()
            )
            evidence.n_clauses[doc_index] += strength > 0
            evidence.total_strength[doc_index] += strength
            if strength > evidence.top_strength[doc_index]:
                evidence.top_strength[doc_index] = strength
                evidence.worst_clauses[doc_index] = " ".join(
                    tokens.distinct.take(tokens.codes[clause]).to_pylist()
                )
        return evidence

    @property
    def features(self) -> np.ndarray:
        density = np.sqrt(self.total_strength / (self.n_tokens + 50))
        max_severity = 1 - np.exp(-self.top_strength)
        return np.column_stack(
            [
                np.ones(len(density)),
                np.log1p(self.total_strength),
                density,
                max_severity,
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression coefficients. The default is untrained and uses the built-in English words."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    @property
    def nbytes(self) -> int:
        return sum(4 * len(term) + 8 for term in self.lexicon.insults)


def logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted``, ``n_hostile_clauses`` and ``worst_clause`` for each row.

    Runs in a single scan with no shuffle, and the score depends only on the text. A score at or above the threshold
    predicts 1. Null and empty texts score the same as any text with no hostile clause. Duplicate rows and null ids are
    preserved, and other columns are dropped.
    """
    broadcast_model = runtime.broadcast(model)

    def score_batch(texts: pa.Array) -> dict:
        evidence = Evidence.gather(texts, broadcast_model.value.lexicon)
        scores = logistic(
            (evidence.features * broadcast_model.value.coefficients).sum(axis=1)
        )
        return {
            "score": scores,
            "n_clauses": evidence.n_clauses,
            "worst_clause": evidence.worst_clauses,
        }

    result = corpus.text_udf(
        score_batch, "score double, n_clauses bigint, worst_clause string"
    )(corpus.sanitize_text())
    return docs.select("doc_id", result.alias("judged")).select(
        "doc_id",
        "judged.score",
        (F.col("judged.score") >= threshold).cast("int").alias("predicted"),
        F.col("judged.n_clauses").alias("n_hostile_clauses"),
        "judged.worst_clause",
    )
