import re
from collections import Counter

import pytest

from pixelfold.llm import quality, queries
from tests.llm.support import (
    collect_by_id,
    documents,
    get_executed_plan,
    make_prose,
    split_words,
)

# Synthetic low-quality texts, keyed by the rule each one fails.
LOW_QUALITY_TEXTS = {
    "too_short": make_prose(1, 5),
    "repeated_phrases": " ".join([make_prose(2, 2)] * 5),
    "many_symbols": make_prose(3).replace(" ", "# "),
    "repeated_lines": make_prose(4, 20) + "\nMenu." * 4,
    "shouting": make_prose(5).upper(),
    "bullet_list": "- " + make_prose(6).replace(". ", ".\n- "),
    "cut_lines": make_prose(7).replace(". ", "...\n"),
}


def measure(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_query_matches_reference_metrics_and_labels(spark, data_dir, texts, labels):
    rows = collect_by_id(queries.quality_ledger(spark, data_dir))
    assert {doc_id: row[1:6] for doc_id, row in rows.items()} == {
        i: measure(text) for i, text in texts.items()
    }
    for row in rows.values():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    eval_labels = [
        label
        for label in labels
        if label["quality"] is not None and not rows[label["doc_id"]].base_failed
    ]
    assert sum(
        rows[label["doc_id"]].kept == label["quality"] for label in eval_labels
    ) >= 0.99 * len(eval_labels)


def test_metrics_handle_unusual_whitespace_and_document_boundaries(spark):
    edge_cases = [
        None,
        "",
        " \n\n ",
        "a b",
        "c a b c",
        "a a a a",
        "x y\x0bz\x1c😀",
        "a\r\na\n\n\na\na ",
        "<a> <a>",
    ]
    rows = collect_by_id(quality.build_ledger(documents(spark, edge_cases)))
    assert [rows[doc_id][1:6] for doc_id in range(len(edge_cases))] == list(
        map(measure, edge_cases)
    )


def test_each_low_quality_text_sets_its_own_failure_bit(spark):
    ledger = quality.build_ledger(
        documents(spark, [*LOW_QUALITY_TEXTS.values(), make_prose(8)])
    )
    assert "Exchange" not in get_executed_plan(ledger)
    assert [
        row.reasons for row in quality.apply_policy(ledger).orderBy("doc_id").collect()
    ] == [*LOW_QUALITY_TEXTS, ""]


def test_min_word_count_threshold_is_inclusive(spark):
    words = make_prose(9).split()
    filtered = quality.filter_by_policy(
        documents(spark, [" ".join(words[:50]), " ".join(words[:49])])
    )
    assert list(collect_by_id(filtered)) == [0]


def test_ablations_match_applying_policy_without_each_rule(spark):
    ledger = quality.build_ledger(
        documents(
            spark,
            [
                *LOW_QUALITY_TEXTS.values(),
                make_prose(8),
                make_prose(9, 3).upper(),
                None,
            ],
        )
    ).cache()
    rows = ledger.collect()
    for row in quality.compute_rule_ablations(ledger).collect():
        bit = next(1 << rule.bit for rule in quality.RULES if rule.name == row.rule)
        regained = [
            r
            for r in rows
            if r.failures & bit and not r.failures & quality.STANDARD_POLICY.mask & ~bit
        ]
        assert row.n_failing == sum(bool(r.failures & bit) for r in rows)
        assert (row.n_regained, row.words_regained) == (
            len(regained),
            sum(r.n_words for r in regained),
        )
    changes = quality.compare_policies(
        ledger, quality.MINIMAL_POLICY, quality.STANDARD_POLICY
    ).collect()
    assert {row[:2]: row.n_docs for row in changes} == {
        (False, False): 4,
        (True, False): 5,
        (True, True): 1,
    }


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        quality.build_ledger(
            documents(spark, []), [*quality.RULES, quality.Rule(0, "again", "true")]
        )
