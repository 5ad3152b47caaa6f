"""Compare every query that has a SQL equivalent against DuckDB on sample, edge-case and empty tables."""

import pytest

from pixelfold.queries import classes, exports, features, files, listings, streams
from pixelfold.sources.tables import SCHEMAS
from tests.support.awkward import write_edge_case_tables
from tests.support.tables import assert_same_rows, run_sql, write_tables

CASES = [
    (files.file_scan, files.FILE_SCAN_SQL),
    (files.scan_exclusions, files.SCAN_EXCLUSIONS_SQL),
    (files.dataset_profile, files.DATASET_PROFILE_SQL),
    (files.class_split_counts, files.CLASS_SPLIT_COUNTS_SQL),
    (files.stored_file_counts, files.STORED_FILE_COUNTS_SQL),
    (files.sync_uploads, files.SYNC_UPLOADS_SQL),
    (listings.file_inventory, listings.FILE_INVENTORY_SQL),
    (listings.folder_inventory, listings.FOLDER_INVENTORY_SQL),
    (listings.listing_changes, listings.LISTING_CHANGES_SQL),
    (listings.extraction_coverage, listings.EXTRACTION_COVERAGE_SQL),
    (features.feature_validation, features.FEATURE_VALIDATION_SQL),
    (features.scaler_stats, features.SCALER_STATS_SQL),
    (features.standardize_features, features.STANDARDIZE_FEATURES_SQL),
    (features.split_drift, features.SPLIT_DRIFT_SQL),
    (exports.feature_table_roundtrip, exports.FEATURE_TABLE_ROUNDTRIP_SQL),
    (exports.export_wide_csv, exports.EXPORT_WIDE_CSV_SQL),
    (exports.export_csv_by_class, exports.EXPORT_CSV_BY_CLASS_SQL),
    (exports.load_wide_csv, exports.LOAD_WIDE_CSV_SQL),
    (exports.preview_rows, exports.PREVIEW_ROWS_SQL),
    (classes.class_centroids, classes.CLASS_CENTROIDS_SQL),
    (classes.component_class_separation, classes.COMPONENT_CLASS_SEPARATION_SQL),
    (classes.closest_classes, classes.CLOSEST_CLASSES_SQL),
    (classes.class_typical_images, classes.CLASS_TYPICAL_IMAGES_SQL),
    (classes.score_density_grid, classes.SCORE_DENSITY_GRID_SQL),
    (classes.nearest_centroid_classify, classes.NEAREST_CENTROID_SQL),
    (classes.class_confusion, classes.CLASS_CONFUSION_SQL),
    (classes.knn_classify, classes.NEIGHBOUR_VOTE_SQL),
    (streams.stream_scaler_stats, streams.RUNNING_STATISTICS_SQL),
    (streams.stream_upload_progress, streams.UPLOAD_PROGRESS_SQL),
    (streams.stream_bucket_status, streams.BUCKET_STATUS_SQL),
]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request, spark, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return data_dir
    tables_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "awkward":
        return write_edge_case_tables(tables_dir)
    return write_tables(tables_dir, **dict.fromkeys(SCHEMAS, []))


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_same_rows(query(spark, tables).toArrow(), run_sql(tables, sql))
