"""Test neighbour search, grouping, clustering and classification, forcing large-table code paths on small inputs."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from pixelfold.operators import clustering, layout, neighbours, recognition
from pixelfold.operators.discriminant import fit_classifier
from pixelfold.operators.grouping import join_group_aggregates, top_per_group
from pixelfold.operators.neighbours import with_neighbours
from pixelfold.queries import classes
from pixelfold.sources.tables import scratch_tables
from tests.support import brute_force
from tests.support.tables import collect_by_key, get_executed_plan


def make_scores_df(spark, points: np.ndarray, labels=None):
    paths = pa.array([f"{index:05d}" for index in range(len(points))], pa.string())
    labels = paths if labels is None else pa.array(labels, pa.string())
    vectors = pa.array(points.tolist(), pa.list_(pa.float32()))
    return spark.createDataFrame(
        pa.table({"path": paths, "label": labels, "pca_features": vectors})
    )


def make_blobs(n_rows: int, seed: int, n_features: int = 4) -> np.ndarray:
    """Generate points around six centroids, rounded to force distance ties. About a third share one vector."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).integers(-60, 60, (6, n_features))
    points = (
        centroids[np.arange(n_rows) % 6] + rng.normal(0, 4, (n_rows, n_features))
    ).round()
    points[rng.random(n_rows) < 1 / 3] = centroids[0]
    return points


def make_spherical_clusters(
    sizes: list[int], centroid_std: float, noise: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return points and labels for 50-dimensional spherical Gaussian clusters of the given sizes."""
    rng = np.random.default_rng(seed)
    labels = np.repeat(np.arange(len(sizes)), sizes)
    return (
        rng.normal(0, centroid_std, (len(sizes), 50))[labels]
        + rng.normal(0, noise, (len(labels), 50)),
        labels,
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"BROADCAST_BYTES": 0, "BLOCK_BYTES": 32 * 150}],
    ids=["broadcast", "cells"],
)
@pytest.mark.parametrize(("n_items", "offset"), [(4500, 0), (400, 1e7), (3, 0)])
def test_neighbour_search_is_exact_and_breaks_ties_by_smallest_key(
    spark, monkeypatch, limits, n_items, offset
):
    for name, value in limits.items():
        monkeypatch.setattr(neighbours, name, value)
    items = make_blobs(n_items, seed=1) + offset
    queries = make_blobs(600, seed=2) + offset
    items[-1], queries[-1] = 2.0**100, -5000
    items_df = make_scores_df(spark, items).toDF("key", "label", "vector")
    rows = collect_by_key(
        with_neighbours(make_scores_df(spark, queries), items_df, 5, 4)
    )
    assert len(rows) == len(queries)
    for index, distances in enumerate(brute_force.pairwise_distances(queries, items)):
        expected_keys, actual = (
            np.argsort(distances, kind="stable")[:5],
            rows[f"{index:05d}"]["neighbours"],
        )
        assert [int(neighbour["key"]) for neighbour in actual] == list(expected_keys)
        assert_allclose(
            [neighbour["distance"] for neighbour in actual],
            distances[expected_keys],
            rtol=1e-12,
        )


def test_knn_classify_with_cell_index_matches_broadcast(spark, data_dir, monkeypatch):
    broadcast_rows = collect_by_key(classes.knn_classify(spark, data_dir))
    monkeypatch.setattr(neighbours, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 400 * 60)
    indexed_df = classes.knn_classify(spark, data_dir)
    assert (
        "SortMergeJoin" in get_executed_plan(indexed_df)
        and collect_by_key(indexed_df) == broadcast_rows
    )


def test_queries_probing_all_cells_are_not_replicated(spark):
    items, queries = np.split(
        np.random.default_rng(0)
        .normal(size=(700, 50))
        .astype(np.float32)
        .astype(float),
        [600],
    )
    with scratch_tables(spark, "cells") as store:
        index = neighbours.CellIndex(
            make_scores_df(spark, items).toDF("key", "label", "vector"), 5, 40, store
        )
        result_df = index.search(
            make_scores_df(spark, queries).drop("label").toDF("query", "vector")
        )
        plan = get_executed_plan(result_df)
        rows = collect_by_key(result_df, "query")
    assert "Generate" not in plan and "Exchange" not in plan[plan.index("MapInArrow") :]
    actual_keys = [
        [int(neighbour["key"]) for neighbour in rows[query_key]["neighbours"]]
        for query_key in sorted(rows)
    ]
    assert (
        actual_keys
        == np.argsort(brute_force.pairwise_distances(queries, items))[:, :5].tolist()
    )


def test_cell_search_returns_no_rows_for_empty_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BROADCAST_BYTES", 0)
    items_df = make_scores_df(spark, make_blobs(20, seed=1)).toDF(
        "key", "label", "vector"
    )
    assert with_neighbours(
        make_scores_df(spark, np.zeros((0, 4))), items_df, 5, 4, n_items=20
    ).isEmpty()


@pytest.mark.parametrize("max_broadcast", [1000, 4])
def test_group_aggregates_join_to_every_row_regardless_of_broadcast_limit(
    spark, max_broadcast
):
    df = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 100 THEN -1 WHEN id < 290 THEN id DIV 2 END AS key"
    )
    aggregates_df = df.groupBy("key").agg(
        F.count("*").alias("n"), F.min("id").alias("first")
    )
    joined_df = join_group_aggregates(df, aggregates_df, ["key"], "n", max_broadcast)
    expected = [
        (i, 100, 0) if i < 100 else (i, 2, i - i % 2) if i < 290 else (i, 10, 290)
        for i in range(300)
    ]
    assert sorted(joined_df.drop("key").collect()) == expected


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_per_group(spark.range(10, numPartitions=2), [F.col("id") > 3], ["id"], n=2)
    )
    assert "Partial" in plan[plan.index("Exchange") :]


def test_clustering_ignores_partitioning_and_assigns_duplicates_to_same_cluster(spark):
    points = make_blobs(3000, seed=3)
    first, second = (
        collect_by_key(clustering.assign_clusters(df, clustering.fit_clusters(df, 6)))
        for df in (make_scores_df(spark, points).repartition(n) for n in (1, 7))
    )
    assert first == second
    assert len({row["cluster"] for row in first.values()}) == 6
    assert len(
        {(row["cluster"], *row["pca_features"]) for row in first.values()}
    ) == len(np.unique(points, axis=0))
    assert max(row["distance"] for row in first.values()) < 25


@pytest.mark.parametrize(
    ("sizes", "noise", "n_partitions"),
    [([200] * 40, 1.0, 1), ([2000] * 30 + [3] * 10, 0.3, 5)],
)
def test_clustering_recovers_balanced_and_imbalanced_classes(
    spark, sizes, noise, n_partitions
):
    points, labels = make_spherical_clusters(sizes, 3, noise, seed=1)
    df = make_scores_df(spark, points).repartition(n_partitions).cache()
    inertia_df = clustering.assign_clusters(
        df, clustering.fit_clusters(df, 40)
    ).selectExpr("sum(distance * distance)")
    reference_inertia = sum(
        size * points[labels == label].var(axis=0).sum()
        for label, size in enumerate(sizes)
    )
    assert inertia_df.first()[0] <= 1.001 * reference_inertia


@pytest.mark.parametrize(
    "points",
    [np.zeros((0, 3)), np.ones((1, 3)), np.ones((5, 3)), np.eye(3)[:2], np.eye(3)],
)
def test_clustering_and_layout_handle_degenerate_inputs(spark, points):
    df = make_scores_df(spark, points)
    clustered = clustering.assign_clusters(df, clustering.fit_clusters(df, 4)).collect()
    assert [row.distance for row in clustered] == [0] * len(points)
    coords = [(row.x, row.y) for row in layout.compute_layout(df).collect()]
    assert len(coords) == len(points)
    assert np.isfinite(coords).all()
    assert len(set(coords)) == len(np.unique(points, axis=0))


def test_multi_region_layout_separates_classes(spark):
    labels = np.arange(1500) % 10
    df = make_scores_df(
        spark,
        12 * np.eye(10)[labels] + np.random.default_rng(4).normal(size=(1500, 10)),
    )
    layout_df = layout.compute_layout(df, region_rows=60, patch_rows=25).orderBy("path")
    coords = np.array(layout_df.select("x", "y").collect())
    assert (
        labels[brute_force.pairwise_distances(coords, coords).argsort(axis=1)[:, 1]]
        == labels
    ).mean() > 0.99


def test_layout_preserves_dense_class_neighbours_across_regions(spark):
    rng = np.random.default_rng(2)
    dense_points = np.pad(rng.normal(0, 0.01, (1000, 2)), ((0, 0), (0, 8)))
    other_points = 12 * np.eye(10)[np.arange(2000) % 10] + rng.normal(size=(2000, 10))
    layout_df = layout.compute_layout(
        make_scores_df(spark, np.r_[dense_points, other_points]),
        region_rows=400,
        patch_rows=200,
    )
    coords = np.array(layout_df.orderBy("path").select("x", "y").collect())
    assert len(np.unique(coords, axis=0)) == len(coords) == 3000
    expected = brute_force.pairwise_distances(dense_points, dense_points).argsort(
        axis=1
    )[:, 1:11]
    actual = brute_force.pairwise_distances(coords[:1000], coords).argsort(axis=1)[
        :, 1:11
    ]
    recall = (expected[:, :, None] == actual[:, None]).any(axis=2).mean()
    assert recall > 0.75


def test_classifier_outperforms_nearest_centroid_on_correlated_features(spark):
    def make_sample_df(seed: int):
        rng = np.random.default_rng(seed)
        class_ids = np.arange(600) % 2
        shared_noise = rng.normal(0, 8, 600)
        points = np.column_stack(
            [shared_noise + 3 * class_ids, shared_noise, np.zeros((600, 8))]
        ) + rng.normal(0, 0.3, (600, 10))
        return make_scores_df(spark, points, np.array(["left", "right"])[class_ids])

    train_df = make_sample_df(5)
    test_df = make_sample_df(6)
    assert (
        recognition.accuracy(
            recognition.predict_nearest_centroid(train_df, test_df, 10)
        )
        < 0.7
    )
    assert (
        recognition.accuracy(recognition.predict(test_df, fit_classifier(train_df, 10)))
        > 0.98
    )


@pytest.mark.parametrize(
    ("sizes", "seed"),
    [([20] * 40, 0), ([20] * 40, 1), ([8, 80] * 20, 2), ([105] * 40, 3)],
)
def test_classifier_meets_nearest_centroid_baseline_on_spherical_classes(
    spark, sizes, seed
):
    points, labels = make_spherical_clusters(sizes, 0.45, 1, seed)
    test_mask = np.arange(len(labels)) - np.searchsorted(labels, labels) < 5
    train_df, test_df = (
        make_scores_df(spark, points[mask], labels[mask].astype(str))
        for mask in (~test_mask, test_mask)
    )
    baseline_accuracy = recognition.accuracy(
        recognition.predict_nearest_centroid(train_df, test_df, 50)
    )
    assert (
        recognition.accuracy(recognition.predict(test_df, fit_classifier(train_df, 50)))
        >= baseline_accuracy
    )


@pytest.mark.parametrize("labels", [["only"], ["a", "b", "c"], ["a", None, "c"]])
def test_classifier_handles_one_row_per_class(spark, labels):
    df = make_scores_df(spark, np.eye(3)[: len(labels)], labels)
    assert recognition.accuracy(recognition.predict(df, fit_classifier(df, 3))) == 1


def test_unlabelled_training_data_yields_no_predictions(spark):
    train_df = make_scores_df(spark, np.eye(2), [None, None])
    test_df = make_scores_df(spark, np.ones((1, 2)), ["a"])
    assert recognition.predict_nearest_centroid(train_df, test_df, 2).collect() == [
        ("00000", "a", None, None)
    ]
    assert recognition.predict_knn(train_df, test_df, 2).collect() == [
        ("00000", "a", None, 0)
    ]
    assert recognition.compare_component_counts(
        train_df, test_df, [1, 2]
    ).collect() == [
        (1, 1, 0, 0.0, True),
        (2, 1, 0, 0.0, False),
    ]
    with pytest.raises(ValueError, match="at least one labelled row"):
        fit_classifier(train_df, 2)
