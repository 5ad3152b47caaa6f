import itertools
import random

import pyarrow.parquet as pq
import pytest

from pixelfold.llm import decontamination, queries
from tests.llm.support import collect_by_id, documents, random_words


def make_benchmark_df(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def overlaps(words, item):
    width = min(len(item), 15)
    starts = itertools.product(
        range(len(words) - width + 1), range(len(item) - width + 1)
    )
    mismatch_counts = (
        sum(words[a + offset] != item[b + offset] for offset in range(width))
        for a, b in starts
    )
    return width >= 6 and any(count <= (width - 6) // 3 for count in mismatch_counts)


@pytest.mark.parametrize("width", range(6, 16))
def test_seed_masks_cover_all_allowed_mismatches(width):
    seeds = [
        int(mask, 2) << shift
        for mask in decontamination.SEED_MASKS
        for shift in range(width - len(mask) + 1)
    ]
    for mismatches in itertools.combinations(range(width), (width - 6) // 3):
        assert any(
            not seed & sum(1 << position for position in mismatches) for seed in seeds
        )


@pytest.mark.parametrize("max_broadcast", [10**6, 0])
def test_find_overlaps_matches_brute_force(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", max_broadcast)
    rng = random.Random(0)
    items = [
        random_words(length, length) for length in (3, 6, 8, 9, 12, 14, 15, 16, 30)
    ]
    corpus = []
    for seed in range(150):
        leak = [
            "other" if rng.random() < seed % 4 / 10 else word
            for word in rng.choice(items)[rng.randrange(2) :]
        ]
        corpus.append(
            random_words(100 + seed, rng.choice([0, 2, 12]))
            + leak
            + random_words(-seed, rng.choice([0, 5]))
        )
    overlaps_df = decontamination.find_overlaps(
        documents(spark, [" ".join(words) for words in corpus]),
        make_benchmark_df(spark, [" ".join(item) for item in items]),
    )
    expected = [
        (d, i)
        for d, words in enumerate(corpus)
        for i, item in enumerate(items)
        if overlaps(words, item)
    ]
    assert (
        sorted(row[:2] for row in overlaps_df.collect()) == expected
        and 40 < len(expected) < 110
    )


def test_ignores_case_punctuation_and_duplicate_items(spark):
    item = random_words(1, 20)
    benchmark_df = make_benchmark_df(spark, [None, "", " ".join(item), ", ".join(item)])
    docs = documents(
        spark,
        ["one two: " + "!! ".join(item[2:]).upper(), " ".join(reversed(item)), None],
    )
    assert decontamination.find_overlaps(docs, benchmark_df).collect() == [
        (0, 2, 2, 2, 20)
    ]
    assert sorted(
        collect_by_id(decontamination.drop_contaminated(docs, benchmark_df))
    ) == [1, 2]
    assert decontamination.drop_contaminated(docs, benchmark_df.limit(0)).count() == 3


def test_query_flags_documents_containing_benchmark_items(spark, data_dir, texts):
    items = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    rows = collect_by_id(queries.benchmark_contamination(spark, data_dir))
    normalized_items = [" ".join(item.split()) for item in items]
    normalized_texts = {
        doc_id: " ".join((text or "").split()) for doc_id, text in texts.items()
    }
    expected = {
        doc_id: any(item in text for item in normalized_items)
        for doc_id, text in normalized_texts.items()
    }
    assert {
        doc_id: row.contaminated for doc_id, row in rows.items()
    } == expected and any(expected.values())
