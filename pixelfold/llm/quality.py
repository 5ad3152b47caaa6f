"""Rule-based quality filtering: scan the texts once, then evaluate any number of policies on failure bitmasks.

The ledger has one row per document, with its quality metrics and a bitmask of the rules it fails. A policy is a
versioned set of rules. Policy evaluation, ablations and comparisons use the ledger and never reread the texts.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.llm import corpus
from pixelfold.llm.text import Parts, run_offsets, segment_sums, split_words

QUALITY_METRICS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur twice or more, the first time included",
    "n_lines": "lines with a word",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words whose cased letters are all capitals",
    "top_word_count": "uses of the most frequent word",
    "n_bullet_lines": "lines that start with a bullet",
    "n_cut_lines": "lines that end in an ellipsis",
    "n_closed_lines": "lines that end like a sentence",
}


@dataclass(frozen=True)
class Rule:
    """A quality rule that fails when ``broken_if``, a SQL predicate over the metrics, is true.

    Bits are never reused, so that stored ledgers remain valid.
    """

    bit: int
    name: str
    broken_if: str


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 12 * n_words"),
    Rule(3, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(4, "repeated_lines", "100 * n_dup_lines > 40 * n_lines"),
    Rule(5, "few_letters", "100 * n_letter_words < 70 * n_words"),
    Rule(6, "shouting", "100 * n_upper_words > 50 * n_words"),
    Rule(7, "one_word_dominates", "100 * top_word_count > 30 * n_words"),
    Rule(8, "bullet_list", "n_lines >= 5 AND 100 * n_bullet_lines > 90 * n_lines"),
    Rule(9, "cut_lines", "n_lines >= 3 AND 100 * n_cut_lines > 30 * n_lines"),
    Rule(10, "few_sentences", "100 * n_closed_lines < 50 * n_lines"),
    Rule(11, "some_repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned rule set that rejects documents failing any of its rules. Published versions are immutable."""

    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({1 << rule.bit for rule in self.rules})

    def keeps(self, failures: Column) -> Column:
        return failures.bitwiseAND(self.mask) == 0


MINIMAL_POLICY = Policy(1, RULES[:2])
STANDARD_POLICY = Policy(2, RULES[:10])
STRICT_POLICY = Policy(3, RULES[:12])


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, the quality metrics and the ``failures`` bitmask for each row, in one scan without a shuffle.

    A null or empty text has 0 for every metric and fails ``too_short``. Duplicate rows and null ids are preserved, and
    other columns are dropped. A metric exactly at a threshold passes the rule.
    """
    metrics = docs.select("doc_id", _metrics_column().alias("measured")).select(
        "doc_id", "measured.*"
    )
    return metrics.withColumn("failures", _failure_mask(rules))


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``reasons``, a comma-separated list of the policy's failed rules."""
    failures = F.col("failures")
    reasons = F.concat_ws(
        ",",
        *(
            F.when(F.getbit(failures, F.lit(rule.bit)) == 1, rule.name)
            for rule in policy.rules
        ),
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(failures),
            "policy_version": F.lit(policy.version),
            "reasons": reasons,
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that pass the policy, with all columns, in one scan. Null and empty texts fail ``too_short``."""
    with_metrics = docs.select(
        F.struct("*").alias("record"), _metrics_column().alias("measured")
    )
    return (
        with_metrics.select("record", "measured.*")
        .where(policy.keeps(_failure_mask(policy.rules)))
        .select("record.*")
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute the effect of removing each rule from a policy.

    ``n_failing`` counts the documents that fail the rule. ``n_regained`` and ``words_regained`` count the additional
    documents and words that would be kept without it. ``implied_bits`` is the bitmask of policy rules failed by all of
    its failing documents; any bit other than its own makes the rule redundant. An empty ledger yields no rows.
    """
    rules = F.array(
        *(
            F.struct(F.lit(r.name).alias("rule"), _rule_mask(r).alias("bit"))
            for r in policy.rules
        )
    )
    mask_rule_pairs = _aggregate_by_failure_mask(ledger).select("*", F.inline(rules))
    policy_failures = F.col("failures").bitwiseAND(policy.mask)
    fails_rule = policy_failures.bitwiseAND(F.col("bit")) != 0
    is_only_failure = policy_failures == F.col("bit")
    return mask_rule_pairs.groupBy("rule").agg(
        _sum_if(fails_rule, "n_docs").alias("n_failing"),
        _sum_if(is_only_failure, "n_docs").alias("n_regained"),
        _sum_if(is_only_failure, "n_words").alias("words_regained"),
        F.bit_and(F.when(fails_rule, policy_failures)).alias("implied_bits"),
    )


def compare_policies(ledger: DataFrame, before: Policy, after: Policy) -> DataFrame:
    """Count documents and words by ``kept_before`` and ``kept_after``, with the failure bits seen in each group."""
    failures = F.col("failures")
    group_cols = before.keeps(failures).alias("kept_before"), after.keeps(
        failures
    ).alias("kept_after")
    aggs = (
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_words").alias("n_words"),
        F.bit_or(failures).alias("seen_bits"),
    )
    return _aggregate_by_failure_mask(ledger).groupBy(*group_cols).agg(*aggs)


def _aggregate_by_failure_mask(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("failures").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def _rule_mask(rule: Rule) -> Column:
    return F.lit(1 << rule.bit).cast("long")


def _failure_mask(rules: Sequence[Rule]) -> Column:
    bits = {rule.bit for rule in rules}
    if len(bits) < len(rules) or not bits <= set(range(63)):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    failure_bits = (
        F.when(F.expr(rule.broken_if), _rule_mask(rule)).otherwise(0) for rule in rules
    )
    return functools.reduce(
        lambda left, right: left.bitwiseOR(right), failure_bits, F.lit(0).cast("long")
    )


def _metrics_column() -> Column:
    return corpus.text_udf(
        _compute_metrics, ", ".join(f"{name} bigint" for name in QUALITY_METRICS)
    )(corpus.sanitize_text())


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lines = Parts.of(pc.split_pattern(texts, "\n"))
    trimmed = pc.ascii_trim_whitespace(lines.distinct)
    lines = lines.where(pc.not_equal(trimmed, ""))
    endings = pc.utf8_slice_codeunits(trimmed, -3)
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.distinct, "[#*$%&|<>]")
        ),
        "n_dup_lines": lines.counts
        - np.bincount(_count_values_per_text(lines)[0], minlength=len(texts)),
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.bounds),
        "n_lines": lines.counts,
        "n_letter_words": words.total(pc.match_substring_regex(words.distinct, r"\pL")),
        "n_upper_words": words.total(pc.utf8_is_upper(words.distinct)),
        "top_word_count": _max_word_frequency(words),
        "n_bullet_lines": lines.total(
            pc.match_substring_regex(trimmed, r"^[-*•‣◦▪]\s")
        ),
        "n_cut_lines": lines.total(pc.match_substring_regex(endings, r"(\.\.\.|…)$")),
        "n_closed_lines": lines.total(
            pc.match_substring_regex(endings, "[.!?。！？][\"'”’»)]?$")
        ),
    }


def _count_values_per_text(parts: Parts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count for each distinct (text, value) pair."""
    radix = max(len(parts.distinct), 1)
    pair_keys = np.sort(parts.owners * radix + parts.codes)
    offsets = run_offsets(pair_keys)
    return pair_keys[offsets[:-1]] // radix, np.diff(offsets)


def _max_word_frequency(words: Parts) -> np.ndarray:
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, *_count_values_per_text(words))
    return max_counts


def _in_repeated_window(words: Parts) -> np.ndarray:
    """Return a mask of the words covered by a three-word window that repeats within its text.

    Windows are compared by exact integer keys, not hashes. Dense-ranking word pairs first keeps keys within 64 bits.
    """
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    radix, codes = len(words.distinct), words.codes
    pair_keys = (words.owners[starts] * radix + codes[starts]) * radix + codes[
        starts + 1
    ]
    pair_keys = np.unique(pair_keys, return_inverse=True)[1]
    _, window_ids, counts = np.unique(
        pair_keys * radix + codes[starts + 2], return_inverse=True, return_counts=True
    )
    covered = np.zeros(len(codes), bool)
    covered[starts[counts[window_ids] > 1, None] + np.arange(3)] = True
    return covered
