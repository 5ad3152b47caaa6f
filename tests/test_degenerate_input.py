"""Tests for queries with no SQL equivalent on degenerate input: empty tables and two identical feature vectors."""

import pytest

from pixelfold.queries import classes, features, files, images, listings, runs, streams
from pixelfold.sources.tables import SCHEMAS
from tests.support.networks import layer_rows
from tests.support.tables import write_tables

EMPTY_TABLES = dict.fromkeys(SCHEMAS, []) | {"network_layers": layer_rows()}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **EMPTY_TABLES)


@pytest.fixture(scope="module")
def twins(spark, tmp_path_factory) -> str:
    rows = [(f"a/Training/{name}", None, [1.5] * 1280) for name in "xy"]
    return write_tables(tmp_path_factory.mktemp("twins"), image_features=rows)


@pytest.mark.parametrize(
    "query",
    [
        runs.merge_changed_features,
        files.archive_ingest,
        listings.approx_storage_profile,
        images.image_decode,
        images.network_top_classes,
        features.bucket_run_summaries,
        features.feature_quantiles,
        features.random_projection,
        streams.stream_archive_ingest,
        streams.stream_refit_components,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        features.run_summary,
        features.feature_correlation,
        features.pca_iterative,
        features.pca_sampled_fit,
    ],
)
def test_fit_raises_on_empty_input(spark, empty, query):
    with pytest.raises(ValueError, match="at least two"):
        query(spark, empty)


@pytest.mark.parametrize(
    ("query", "column", "value"),
    [
        (features.run_summary, "explained_variance_pct", None),
        (features.pca_iterative, "eigenvalue", 0),
        (features.pca_sampled_fit, "variance", 0),
        (features.update_fitted_model, "alignment", 0),
        (classes.component_count_selection, "accuracy", None),
    ],
)
def test_identical_vectors_have_zero_variance(spark, twins, query, column, value):
    assert {row[column] for row in query(spark, twins).collect()} == {value}
