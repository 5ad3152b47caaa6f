"""Tests comparing queries on stored vectors with NumPy reference results for the full sample table."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from pixelfold.queries import classes, features, listings, streams
from pixelfold.queries.inputs import read_valid_scores
from tests.support import brute_force
from tests.support.brute_force import ReferencePCA
from tests.support.tables import collect_by_key, column, read_rows, collect_rows


@pytest.fixture(scope="module")
def rows(data_dir) -> list[dict]:
    return brute_force.filter_valid_rows(
        read_rows(data_dir, "image_features"), "features", 1280
    )


@pytest.fixture(scope="module")
def reduced(data_dir) -> list[dict]:
    return brute_force.filter_valid_rows(
        read_rows(data_dir, "reduced_features"), "pca_features", 50
    )


@pytest.fixture(scope="module")
def fit(rows) -> ReferencePCA:
    return ReferencePCA(column(rows, "features"))


@pytest.fixture(scope="module")
def training_fit(rows) -> ReferencePCA:
    return ReferencePCA(column(split(rows, training=True), "features"))


def split(rows: list[dict], training: bool, labelled: bool = False) -> list[dict]:
    split_rows = [row for row in rows if ("/Training/" in row["path"]) == training]
    return (
        [row for row in split_rows if row["label"] is not None]
        if labelled
        else split_rows
    )


def align_rows(df, rows: list[dict], key: str = "path") -> list[dict]:
    """Collect `df` in the same key order as `rows`, asserting that keys and labels match."""
    actual_by_key = collect_by_key(df, key)
    assert {row_key: row["label"] for row_key, row in actual_by_key.items()} == {
        row[key]: row["label"] for row in rows
    }
    return [actual_by_key[row[key]] for row in rows]


def collect_sorted(df, key: str = "component") -> list[dict]:
    return sorted(collect_rows(df), key=lambda row: row[key])


def assert_scores(df, rows: list[dict], reference: ReferencePCA) -> None:
    scores = column(align_rows(df, rows), "pca_features")
    assert_allclose(
        scores, reference.scores(column(rows, "features")), rtol=1e-6, atol=1e-6
    )


@pytest.mark.parametrize(
    "query", [features.reduce_features, features.reduce_ml_vectors]
)
def test_reduce_features(spark, data_dir, rows, fit, query):
    assert_scores(query(spark, data_dir), rows, fit)


def test_project_test_split(spark, data_dir, rows, training_fit):
    assert_scores(
        features.project_test_split(spark, data_dir),
        split(rows, training=False),
        training_fit,
    )


def test_stream_project_features(spark, data_dir, rows, training_fit):
    assert_scores(streams.stream_project_features(spark, data_dir), rows, training_fit)


def test_pca_components(spark, data_dir, fit):
    result = collect_sorted(features.pca_components(spark, data_dir))
    assert_allclose(column(result, "eigenvalue"), fit.eigenvalues[:50], rtol=1e-10)
    assert_allclose(column(result, "loadings"), fit.components[:50], atol=1e-9)
    assert not column(result, "loadings")[:, ~fit.varying].any()


def test_explained_variance(spark, data_dir, fit):
    result = collect_sorted(features.explained_variance(spark, data_dir))
    ratios = fit.eigenvalues[:50] / fit.varying.sum()
    assert_allclose(column(result, "ratio"), ratios)
    assert_allclose(column(result, "cumulative"), np.cumsum(ratios))


def test_stream_refit_components(spark, data_dir, rows, fit):
    result = collect_sorted(streams.stream_refit_components(spark, data_dir))
    assert set(column(result, "n_images")) == {len(rows)}
    assert_allclose(column(result, "eigenvalue"), fit.eigenvalues[:50])
    assert_allclose(
        column(result, "cumulative"),
        np.cumsum(fit.eigenvalues[:50]) / fit.eigenvalues.sum(),
    )


def test_components_for_variance(spark, data_dir, fit):
    result = collect_sorted(
        features.components_for_variance(spark, data_dir), "target_pct"
    )
    assert list(column(result, "target_pct")) == [50, 80, 90, 95, 99]
    for row in result:
        assert (
            fit.explained_pct(row["n_components"] - 1)
            < row["target_pct"]
            <= row["reached_pct"]
        )
        assert row["reached_pct"] == pytest.approx(
            fit.explained_pct(row["n_components"])
        )


def test_run_summary(spark, data_dir, rows, fit):
    (summary,) = features.run_summary(spark, data_dir).collect()
    n_loaded = len(read_rows(data_dir, "image_features"))
    n_classes = len({row["label"] for row in rows})
    assert summary[:6] == pytest.approx(
        (n_loaded, len(rows), n_classes, 1280, 50, fit.explained_pct())
    )
    assert spark.read.parquet(summary.parquet_location).count() == len(rows)
    assert spark.read.csv(summary.csv_location, header=True).count() == len(rows)


def test_feature_correlation(spark, data_dir, fit):
    result = collect_sorted(features.feature_correlation(spark, data_dir), "dim")
    expected = np.cov(fit.standardized.T)
    assert_allclose(column(result, "correlations"), expected, atol=1e-10)
    assert_allclose(
        column(result, "max_other"),
        np.abs(expected - np.diag(np.diag(expected))).max(axis=1),
        atol=1e-10,
    )


def test_reconstruction_error(spark, data_dir, rows, fit):
    result = align_rows(features.reconstruction_error(spark, data_dir), rows)
    squared_norms = np.square(fit.standardized).sum(axis=1)
    errors = squared_norms - np.square(fit.scores(fit.matrix)).sum(axis=1)
    assert_allclose(column(result, "squared_error"), errors)
    assert_allclose(column(result, "lost_share"), errors / squared_norms)


def test_update_fitted_model(spark, data_dir, fit, training_fit):
    result = collect_sorted(features.update_fitted_model(spark, data_dir))
    assert {(row["n_before"], row["n_after"]) for row in result} == {
        (len(training_fit.matrix), len(fit.matrix))
    }
    assert_allclose(column(result, "eigenvalue_before"), training_fit.eigenvalues[:50])
    assert_allclose(column(result, "eigenvalue_after"), fit.eigenvalues[:50])
    alignment = np.abs((fit.components * training_fit.components).sum(axis=1))[:50]
    assert_allclose(column(result, "alignment"), alignment, atol=1e-9)


def test_bucket_run_summaries(spark, data_dir, rows):
    result = collect_by_key(
        features.bucket_run_summaries(spark, data_dir), "bucket_name"
    )
    assert result.keys() == {row["path"].split("/")[2] for row in rows}
    for bucket, summary in result.items():
        bucket_rows = [row for row in rows if row["path"].split("/")[2] == bucket]
        reference = ReferencePCA(column(bucket_rows, "features"))
        expected = (
            len(bucket_rows),
            len({row["label"] for row in bucket_rows}),
            reference.varying.sum(),
            *map(reference.explained_pct, (1, 50)),
        )
        assert list(summary.values())[1:] == pytest.approx(expected)


def test_embedding_scores_wide(spark, data_dir):
    embeddings = brute_force.filter_valid_rows(
        read_rows(data_dir, "embeddings"), "embedding", 64
    )
    result = align_rows(
        features.embedding_scores_wide(spark, data_dir), embeddings, "vec_id"
    )
    matrix = column(embeddings, "embedding")
    scores = np.column_stack([column(result, f"f_{index}") for index in range(50)])
    assert_allclose(scores, ReferencePCA(matrix).scores(matrix), atol=1e-6)


def test_pca_iterative(spark, data_dir, fit):
    result = collect_sorted(features.pca_iterative(spark, data_dir))
    loadings = column(result, "loadings")
    eigenvalues = column(result, "eigenvalue")
    assert_allclose(loadings @ loadings.T, np.eye(50), atol=1e-9)
    assert_allclose(eigenvalues, (fit.standardized @ loadings.T).var(axis=0, ddof=1))
    assert_allclose(eigenvalues, fit.eigenvalues[:50], rtol=0.01)
    residuals = loadings @ np.cov(fit.standardized.T) - eigenvalues[:, None] * loadings
    assert (np.linalg.norm(residuals, axis=1) <= 0.02 * eigenvalues).all()
    assert (loadings.max(axis=1) >= -loadings.min(axis=1)).all()


def test_pca_sampled_fit_is_exact_for_small_table(spark, data_dir, rows, fit):
    result = collect_sorted(features.pca_sampled_fit(spark, data_dir))
    assert set(column(result, "n_sampled")) == {len(rows)}
    assert_allclose(column(result, "loadings"), fit.components[:50], atol=1e-9)
    assert_allclose(column(result, "variance"), fit.eigenvalues[:50])


def test_random_projection_preserves_distances(spark, data_dir, rows, fit):
    projected = column(
        align_rows(features.random_projection(spark, data_dir), rows), "projected"
    )
    original_dists, projected_dists = (
        brute_force.pairwise_distances(matrix[:100], matrix)
        for matrix in (fit.matrix, projected)
    )
    assert projected.shape[1] == 256
    assert (
        np.abs(projected_dists - original_dists) <= 0.2 * original_dists
    ).mean() > 0.999
    assert not projected_dists[original_dists == 0].any()


def test_feature_quantiles_are_exact_for_small_table(spark, data_dir, fit):
    result = collect_sorted(features.feature_quantiles(spark, data_dir), "dim")
    assert (column(result, "n_zero") == (fit.matrix == 0).sum(axis=0)).all()
    assert (column(result, "n_saturated") == (fit.matrix >= 6).sum(axis=0)).all()
    for percentile in (50, 90, 99):
        assert (
            column(result, f"p{percentile}")
            == np.percentile(fit.matrix, percentile, 0, method="inverted_cdf")
        ).all()


def test_component_count_selection(spark, data_dir, rows, training_fit):
    train_rows = split(rows, training=True, labelled=True)
    test_rows = split(rows, training=False, labelled=True)
    correct_by_k = {}
    for k in (2, 5, 10, 20, 50):
        train_scores, test_scores = (
            training_fit.scores(column(subset, "features"), k)
            for subset in (train_rows, test_rows)
        )
        predicted = brute_force.predict_nearest_centroid(
            train_scores, column(train_rows, "label"), test_scores
        )
        correct_by_k[k] = (predicted == column(test_rows, "label")).sum()
    best_k = max(correct_by_k, key=correct_by_k.get)
    expected = [
        (k, len(test_rows), n, n / len(test_rows), k == best_k)
        for k, n in correct_by_k.items()
    ]
    assert (
        sorted(classes.component_count_selection(spark, data_dir).collect()) == expected
    )


def test_classifier_head_outperforms_nearest_centroid_on_test_split(
    spark, data_dir, reduced
):
    result = align_rows(
        classes.classifier_head(spark, data_dir), split(reduced, training=False)
    )
    train_rows = split(reduced, training=True, labelled=True)
    test_rows = split(reduced, training=False, labelled=True)
    baseline = brute_force.predict_nearest_centroid(
        column(train_rows, "pca_features"),
        column(train_rows, "label"),
        column(test_rows, "pca_features"),
    )
    assert (
        sum(row["predicted"] == row["label"] for row in result)
        > (baseline == column(test_rows, "label")).sum()
    )
    assert all(0 < row["probability"] <= 1 for row in result)


def test_cluster_images(spark, data_dir, reduced):
    result = align_rows(classes.cluster_images(spark, data_dir), reduced)
    points = column(reduced, "pca_features")
    labels = np.array([repr(row["label"]) for row in reduced])

    def compute_centroid_distances(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names, group_indices = np.unique(groups, return_inverse=True)
        dists = brute_force.pairwise_distances(
            points, np.array([points[groups == name].mean(axis=0) for name in names])
        )
        return dists[np.arange(len(points)), group_indices], dists.min(axis=1)

    assigned_dists, nearest_dists = compute_centroid_distances(
        column(result, "cluster")
    )
    assert set(column(result, "cluster")) <= set(range(len(set(labels) - {"None"})))
    assert_allclose(column(result, "distance"), assigned_dists, atol=1e-9)
    assert (assigned_dists == nearest_dists).mean() >= 0.98
    assert (
        np.square(assigned_dists).sum()
        <= np.square(compute_centroid_distances(labels)[0]).sum()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_image_map_has_higher_neighbour_recall_than_2d_pca(spark, data_root, scale):
    reduced = read_valid_scores(spark, str(data_root / scale)).toArrow().to_pylist()
    result = align_rows(classes.image_map_2d(spark, str(data_root / scale)), reduced)
    points = column(reduced, "pca_features")

    def find_neighbours(matrix: np.ndarray) -> list[set]:
        squared_norms = np.square(matrix).sum(axis=1)
        return [
            set(np.argsort(squared_norms - 2 * (matrix @ row))[1:11]) for row in matrix
        ]

    def recall(embedding: np.ndarray) -> float:
        return np.mean(
            [
                len(a & b) / 10
                for a, b in zip(find_neighbours(points), find_neighbours(embedding))
            ]
        )

    assert recall(np.column_stack([column(result, "x"), column(result, "y")])) > max(
        0.5, 3 * recall(points[:, :2])
    )


def test_approx_storage_profile(spark, data_dir):
    listing_rows = read_rows(data_dir, "bucket_listing")
    result = collect_by_key(
        listings.approx_storage_profile(spark, data_dir), "bucket_name"
    )
    assert result.keys() == {row["bucket_name"] for row in listing_rows}
    for bucket, estimate in result.items():
        keys = [
            row["object_key"] for row in listing_rows if row["bucket_name"] == bucket
        ]
        image_keys = {key for key in keys if key.endswith(".jpg")}
        exact_counts = (
            len(set(keys)),
            len(image_keys),
            len({key.split("/")[-2] for key in image_keys if "/" in key}),
        )
        assert estimate["n_rows"] == len(keys)
        assert list(estimate.values())[2:] == pytest.approx(exact_counts, rel=0.05)
