import itertools
import random

import numpy as np
import pytest

from pixelfold.llm import queries
from pixelfold.llm.jaccard.components import find_connected_components
from pixelfold.llm.jaccard.join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)
from pixelfold.llm.jaccard.metric import ShingleSpace, label_components
from pixelfold.llm.jaccard.regions import RegionJoin, TaskLimits
from pixelfold.sources.tables import scratch_tables
from tests.llm.support import (
    collect_by_id,
    documents,
    split_lowercase_words,
    random_words,
    make_documents_df,
)


def shingles(text):
    words = split_lowercase_words(text)
    return {
        hash(tuple(words[start : start + 5]))
        for start in range(max(len(words) - 4, bool(words)))
    }


def connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        return node if parents[node] == node else find_root(parents[node])

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_clusters(sets):
    def is_similar(a, b):
        overlap = 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)) and len(a & b)
        return overlap and 100 * overlap >= 75 * (len(a) + len(b) - overlap)

    return connected_components(
        sets,
        [
            (a, b)
            for a, b in itertools.combinations(sets, 2)
            if is_similar(sets[a], sets[b])
        ],
    )


def expected_rows(texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    return {
        doc_id: (doc_id, len(sets[doc_id]), root)
        for doc_id, root in brute_force_clusters(sets).items()
    }


def make_mutated_sets(seed, count):
    """Generate sets by randomly mutating earlier ones, so that pairwise distances span the full range."""
    rng = random.Random(seed)
    new_ids = itertools.count()
    sets = [set(itertools.islice(new_ids, 24)) for _ in range(4)]
    while len(sets) < count:
        parent = sorted(rng.choice(sets[-12:]))
        sets.append(
            {
                *rng.sample(parent, len(parent) - (edits := rng.randrange(6))),
                *itertools.islice(new_ids, edits),
            }
        )
    return sets


def make_shingle_space(sets):
    return ShingleSpace([np.array(sorted(hashes), np.uint64) for hashes in sets], 75)


@pytest.mark.parametrize("seed", range(10))
def test_cells_preserve_all_edges_and_recursion_matches_brute_force(seed):
    sets = make_mutated_sets(seed, 200)
    indices = np.arange(200)
    space = make_shingle_space(sets)
    pivots = np.random.default_rng(seed).choice(200, 8)
    distances, adjacency = space.compare(indices, indices)
    cells = space.cells(distances[np.ix_(pivots, pivots)], distances[pivots])
    assert (cells.T @ cells)[adjacency].all() and not (cells.T @ cells).all()
    assert dict(enumerate(label_components(space, indices))) == brute_force_clusters(
        dict(enumerate(sets))
    )


def test_comparison_count_is_linear_for_near_duplicate_group(monkeypatch):
    space = make_shingle_space([{*range(50), 100 + i} for i in range(1000)])
    pair_counts = []
    compare = space.compare
    monkeypatch.setattr(
        space,
        "compare",
        lambda a, b: pair_counts.append(len(a) * len(b)) or compare(a, b),
    )
    assert (
        not label_components(space, np.arange(1000)).any()
        and sum(pair_counts) <= 8 * 1000
    )


def test_splitting_and_tiling_oversized_region_matches_brute_force(spark):
    equidistant_sets = [
        {*range(9000, 9020), *range(9100 + 2 * n, 9105 + 2 * n)}
        for n in range(60)
        if n % 9
    ]
    sets = dict(enumerate(make_mutated_sets(1, 90) + equidistant_sets))
    rows = [
        (0, owner, len(hashes), 1.0, np.array(sorted(hashes), np.uint64).tobytes())
        for owner, hashes in sets.items()
    ]
    schema = "region bigint, owner bigint, n_shingles bigint, typicality double, shingles binary"
    with scratch_tables(spark, "test") as store:
        rows = store(spark.createDataFrame(rows, schema).coalesce(1))
        join = RegionJoin(
            rows.select("owner", "shingles"), 75, TaskLimits(documents=20), store
        )
        assert connected_components(
            sets, join.links(rows.drop("shingles")).drop("similarity").collect()
        ) == brute_force_clusters(sets)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *itertools.pairwise(path),
        *((leaf, 999) for leaf in range(500, 600)),
        (7, 7),
        (999, 500),
    ]
    with scratch_tables(spark, "test") as store:
        actual = dict(
            find_connected_components(spark.createDataFrame(edges), store).collect()
        )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_query_matches_brute_force(spark, data_dir, texts):
    assert collect_by_id(
        queries.near_duplicate_groups(spark, data_dir)
    ) == expected_rows(texts)


def test_grouping_handles_threshold_chains_short_texts_and_boilerplate(spark):
    base = random_words(1, 80)
    boilerplate = random_words(2, 40)
    texts = [
        base[:16],
        base[:20],
        base[:25],
        base[40:54],
        base[40:58],
        ["A", "b"],
        ["a", "B"],
        ["É"],
        ["é"],
        [],
        [],
    ]
    texts += [boilerplate + random_words(10 + i, 1 + i % 12) for i in range(40)]
    texts = [*map(" ".join, texts), None]
    actual = collect_by_id(
        similarity_groups(documents(spark, texts), limits=TaskLimits(documents=16))
    )
    assert actual == expected_rows(dict(enumerate(texts)))
    assert [actual[doc_id].component_id for doc_id in range(11)] == [
        0,
        0,
        0,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
        10,
    ]


def test_similar_pairs_returns_all_distinct_text_matches_and_one_pair_per_duplicate(
    spark,
):
    words = random_words(3, 200)
    texts = [" ".join(words[start : start + 40]) for start in range(30)]
    sets = list(map(shingles, texts))
    pairs = {
        (b, a): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in itertools.combinations(range(30), 2)
    }
    expected = {
        pair: similarity for pair, similarity in pairs.items() if similarity >= 0.75
    } | {(30, 4): 1, (31, 4): 1}
    docs = documents(spark, [*texts, texts[4], texts[4], None])
    actual = similar_pairs(docs, limits=TaskLimits(documents=8)).collect()
    assert {row[:2]: row.similarity for row in actual} == pytest.approx(
        expected
    ) and len(actual) == len(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    expected = [(4, "a b"), (4, "c"), (5, None), (6, None), (None, "d")]
    docs = make_documents_df(spark, [(None, "a b"), (9, "A b"), (4, "a b"), *expected])
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str) == expected
