"""Tests for feature scaling, PCA and the distributed aggregations they rely on."""

import math
import pickle

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array

from pixelfold import runtime
from pixelfold.batches import from_matrix
from pixelfold.operators import (
    approximate,
    pca,
    quantiles,
    scaling,
    summaries,
    variance,
)
from pixelfold.operators.mllib import StandardizedPCA
from pixelfold.operators.pca import Moments, Reducer
from pixelfold.operators.sampling import sample_rows
from pixelfold.sources.model_files import load_model, save_model, to_bytes
from tests.support.brute_force import ReferencePCA
from tests.support.tables import column, collect_rows


def make_correlated_matrix(n_rows: int, n_dims: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    matrix = (
        rng.normal(size=(n_rows, n_dims)) * 0.85 ** np.arange(n_dims)
    ) @ rng.normal(size=(n_dims, n_dims))
    return matrix.astype(np.float32).astype(float)


def make_features_df(spark, vectors, partitions: int = 3):
    rows = [
        (f"{index:06d}", list(map(float, vector)))
        for index, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(
        rows, "path string, features array<float>"
    ).repartition(partitions)


def collect_matrix(df, col_name: str) -> np.ndarray:
    return column(collect_rows(df.orderBy("path")), col_name)


@pytest.fixture
def deep_trees(monkeypatch):
    """Lower the tree aggregation limits so a few partitions need as many merge levels as thousands normally would."""
    for name, value in {
        "FAN_IN": 2,
        "MAX_FETCHED": 1,
        "PARTITIONS_PER_TASK": 1,
    }.items():
        monkeypatch.setattr(summaries, name, value)


def test_scores_and_variance_match_mllib_up_to_sign(spark):
    df = make_features_df(spark, make_correlated_matrix(300, 20))
    stages = [
        StandardScaler(
            inputCol="vector", outputCol="scaled", withMean=True, withStd=True
        ),
        PCA(k=6, inputCol="scaled", outputCol="scores"),
    ]
    vectors_df = df.withColumn("vector", array_to_vector("features"))
    model = Pipeline(stages=stages).fit(vectors_df)
    expected = collect_matrix(
        model.transform(vectors_df).select(
            "path", vector_to_array("scores").alias("scores")
        ),
        "scores",
    )
    reducer = pca.fit_reducer(df, n_components=6)
    scores = collect_matrix(pca.project(df, reducer), "pca_features")
    assert_allclose(
        scores * np.sign((scores * expected).sum(axis=0)), expected, atol=1e-6
    )
    assert_allclose(
        reducer.variance_ratios, model.stages[1].explainedVariance.toArray()
    )


def test_standardized_pca_supports_pipeline_fit_save_and_load(spark, tmp_path):
    reference = ReferencePCA(make_correlated_matrix(60, 8))
    vectors_df = make_features_df(spark, reference.matrix).select(
        "path", array_to_vector("features").alias("vector")
    )
    stage = StandardizedPCA(k=3, inputCol="vector", outputCol="scores")
    Pipeline(stages=[stage]).fit(vectors_df).save(str(tmp_path / "m"))
    model = PipelineModel.load(str(tmp_path / "m"))
    scores_df = model.transform(vectors_df).select(
        "path", vector_to_array("scores").alias("scores")
    )
    assert_allclose(
        collect_matrix(scores_df, "scores"),
        reference.scores(reference.matrix, 3),
        atol=1e-10,
    )
    assert_allclose(
        model.stages[0].explainedVariance.toArray(), reference.eigenvalues[:3] / 8
    )
    assert_allclose(
        model.stages[0].pc.toArray(), reference.components[:3].T, atol=1e-10
    )


@pytest.mark.parametrize("partitions", [1, 11])
def test_moments_are_independent_of_tree_aggregation_depth(
    spark, deep_trees, partitions
):
    matrix = make_correlated_matrix(400, 12)
    with runtime.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        moments = pca.fit_moments(make_features_df(spark, matrix, partitions))
    assert moments.scaler.count == 400
    assert_allclose(moments.correlation(), np.corrcoef(matrix.T), atol=1e-12)


def test_skewed_groups_are_fitted_independently(spark, deep_trees):
    matrix = make_correlated_matrix(200, 12)
    groups = np.array(["hot"] * 170 + [None] * 20 + ["few"] * 9 + ["single"])
    df = spark.createDataFrame(
        pa.table({"group": groups, "label": groups, "features": matrix.tolist()})
    )
    result_df = variance.summaries_by_group(df.repartition(7), "group", n_components=3)
    group_summaries = {row[0]: row[1:] for row in result_df.collect()}
    assert group_summaries.pop("single") == (1, 1, 0, None, None)
    assert group_summaries.keys() == {"hot", None, "few"}
    for group, summary in group_summaries.items():
        reference = ReferencePCA(matrix[groups == group])
        assert summary == pytest.approx(
            (
                len(reference.matrix),
                1,
                12,
                reference.explained_pct(1),
                reference.explained_pct(3),
            )
        )


def test_moments_are_numerically_stable_with_large_offset():
    matrix = make_correlated_matrix(90, 5)
    moments = Moments.merge(
        [Moments.of(chunk + 1e8) for chunk in np.array_split(matrix, [1, 3, 50])]
    )
    assert_allclose(moments.correlation(), np.corrcoef(matrix.T), atol=1e-7)


def test_constant_dimensions_and_single_rows_standardize_to_zero(spark):
    df = make_features_df(spark, [[1, 0.1], [2, 0.1], [3, 0.1]])
    assert collect_matrix(scaling.standardize(df), "features_scaled").tolist() == [
        [-1, 0],
        [0, 0],
        [1, 0],
    ]
    assert scaling.fit_scaler(df).standardize(np.array([[4.0, 9.0]])).tolist() == [
        [2, 0]
    ]
    assert collect_matrix(
        scaling.standardize(make_features_df(spark, [[1, 5]])), "features_scaled"
    ).tolist() == [[0, 0]]


def test_two_rows_yield_one_component_with_first_tied_loading_positive(spark):
    reducer = pca.fit_reducer(
        make_features_df(spark, [[7, 0.3, 5, 1.1], [7, 0.1, 9, 0.2]]), n_components=3
    )
    assert_allclose(reducer.eigenvalues, [3, 0, 0])
    assert_allclose(
        reducer.components,
        [np.array([0, 1, -1, 1]) / math.sqrt(3), np.zeros(4), np.zeros(4)],
    )


def test_variance_metrics_are_null_for_constant_input(spark):
    moments = pca.fit_moments(make_features_df(spark, [[1, 2]] * 3))
    reducer = Reducer.from_moments(moments, 1)
    assert reducer.explained_variance_pct is None
    assert variance.explained_variance(spark, reducer).collect() == [(0, None, None)]
    assert variance.components_for_variance(spark, moments, [50]).collect() == [
        (50, None, None)
    ]
    assert pca.reconstruction_error(make_features_df(spark, [[1, 2]]), reducer).first()[
        1:
    ] == (0, None)


@pytest.mark.parametrize(
    ("vectors", "n_components", "message"),
    [
        ([], 1, "at least two"),
        ([[1, 2]], 1, "at least two"),
        ([[1, 2], [3, 4]], 3, "cannot keep 3 components"),
        ([[1, 2], [3]], 1, "one length"),
        ([[1, 2], [3, math.nan]], 1, "must be finite"),
    ],
)
def test_fit_raises_descriptive_error_on_invalid_input(
    spark, vectors, n_components, message
):
    with pytest.raises(Exception, match=message):
        pca.fit_reducer(
            make_features_df(spark, vectors, partitions=1), n_components=n_components
        )


def test_model_save_load_round_trip_is_exact(spark, tmp_path):
    reducer = Reducer.from_moments(Moments.of(make_correlated_matrix(30, 8)), 4)
    save_model(spark, reducer, str(tmp_path / "new" / "reducer.npz"))
    reloaded = load_model(spark, Reducer, str(tmp_path / "new" / "reducer.npz"))
    assert to_bytes(reloaded) == to_bytes(reducer)
    assert_array_equal(reloaded.components, reducer.components)


@pytest.mark.parametrize(("n_rows", "width"), [(500, 200), (3, 40), (100, 6)])
def test_iterative_fit_matches_reference_on_random_matrices(spark, n_rows, width):
    matrix = (
        np.random.default_rng(1)
        .normal(size=(n_rows, width))
        .astype(np.float32)
        .astype(float)
    )
    matrix[:, 0] = 1
    reducer, _ = approximate.fit_iteratively(
        make_features_df(spark, matrix), n_components=5, tolerance=0.002
    )
    assert_allclose(reducer.components @ reducer.components.T, np.eye(5), atol=1e-9)
    assert_allclose(
        reducer.eigenvalues, ReferencePCA(matrix).eigenvalues[:5], rtol=0.002, atol=1e-9
    )


def test_sampled_fit_explained_variance_is_close_to_full_fit(spark):
    reference = ReferencePCA(make_correlated_matrix(4000, 30))
    reducer, n_sampled = approximate.fit_on_sample(
        make_features_df(spark, reference.matrix), n_components=5, sample_size=400
    )
    assert n_sampled == 400
    assert_allclose(
        reducer.eigenvalues,
        (reference.standardized @ reducer.components.T).var(axis=0, ddof=1),
    )
    assert 0.97 < reducer.eigenvalues.sum() / reference.eigenvalues[:5].sum() < 1


def test_sample_has_exact_size_and_is_uniform_and_partition_independent(spark):
    first, second = (
        [
            row.id
            for row in sample_rows(
                spark.range(50_000, numPartitions=n), "id", 1000, 50_000
            ).collect()
        ]
        for n in (1, 9)
    )
    assert first == second
    assert len(set(first)) == 1000
    assert np.histogram(first, 5, (0, 50_000))[0].min() > 160


def test_percentiles_stay_within_rank_error_bound_after_many_merges(spark, deep_trees):
    n_rows = 300_000
    df = spark.range(n_rows, numPartitions=6).selectExpr(
        "array(id, -id * id, if(id < 200000, 0, 6)) AS features"
    )
    with runtime.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3001"}
    ):
        increasing, decreasing, two_valued = (
            quantiles.profile_dimensions(df).orderBy("dim").collect()
        )
    assert two_valued == (2, n_rows, 200_000, 100_000, 0, 6, 6)
    for percentile in (50, 90, 99):
        assert abs(increasing[f"p{percentile}"] / n_rows - percentile / 100) < 0.0025
        assert (
            abs(
                1 - math.sqrt(-decreasing[f"p{percentile}"]) / n_rows - percentile / 100
            )
            < 0.0025
        )


def counting_merge(merge_sizes: list[int]):
    def merge(partials):
        merge_sizes.append(len(partials))
        return Moments.merge(partials)

    return merge


def test_high_dimensional_moments_are_merged_incrementally_per_batch():
    matrix = np.random.default_rng(0).normal(size=(1300, 1280))
    merge_sizes = []
    moments = summaries._describe_all(
        [from_matrix(matrix)] * 4, Moments.of, counting_merge(merge_sizes)
    )
    assert max(merge_sizes) == 2 and moments.scaler.count == 4 * 1300
    assert_allclose(moments.products(), 4 * Moments.of(matrix).products(), atol=1e-8)


def test_high_dimensional_partial_moments_are_deserialized_one_at_a_time():
    partial_moments = Moments.of(np.random.default_rng(0).normal(size=(1300, 1280)))
    merge_sizes = []
    moments = summaries._merge_states(
        pa.array([pickle.dumps(partial_moments)] * 5), counting_merge(merge_sizes)
    )
    assert max(merge_sizes) == 2 and moments.scaler.count == 5 * 1300
    assert_allclose(moments.products(), 5 * partial_moments.products(), atol=1e-8)
