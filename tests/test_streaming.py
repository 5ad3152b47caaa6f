"""Tests for streaming jobs across micro-batches, failures and restarts. The corrupted files are synthetic."""

import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import StreamingQueryException

from pixelfold import storage
from pixelfold.operators.pca import Moments, Reducer
from pixelfold.queries import streams
from pixelfold.sources.model_files import save_model
from pixelfold.sources.tables import stream_table
from pixelfold.streaming.ingest import ArchiveIngest, FeatureIngest
from pixelfold.streaming.monitoring import BucketStatus, UploadProgress
from pixelfold.streaming.reduction import Projection, RunningReducer, RunningScaler
from tests.support.brute_force import ReferencePCA
from tests.support.files import archive, random_image, encode_png, read_tree
from tests.support.networks import expected_features
from tests.support.tables import (
    assert_same_rows,
    at,
    collect_by_key,
    column,
    file_rows,
    collect_rows,
    run_sql,
    to_arrow,
    write_tables,
)

MATRIX = (
    np.random.default_rng(0).gamma(2, size=(30, 5)).astype(np.float32).astype(float)
)
FEATURES = [(f"{index:02d}", "a", row) for index, row in enumerate(MATRIX.tolist())]
FEATURE_BATCHES = [
    FEATURES[:1],
    [*FEATURES[1:20], ("short", "a", [1.0])],
    [("null", "a", None)],
    FEATURES[20:],
]


@pytest.fixture(params=["before storing", "after storing"])
def run_with_a_stop(request, spark, tmp_path, monkeypatch):
    """Return a runner that fails a streaming job in its second micro-batch, then resumes with a new job instance."""

    def inject_failure(*_args):
        raise InterruptedError("stopped on purpose")

    def run(job_factory, table_name: str, batches: list[list[tuple]]):
        source_dir = tmp_path / "in, box" / f"{table_name}.parquet"
        source_dir.mkdir(parents=True)
        for index, rows in enumerate(batches):
            pq.write_table(to_arrow(table_name, rows), source_dir / f"{index}.parquet")
            os.utime(source_dir / f"{index}.parquet", (index, index))
        job = job_factory(str(tmp_path / "job"))
        original_store = job.store

        def store_with_failure(batch_df, batch_id: int) -> None:
            with monkeypatch.context() as patch:
                if batch_id == 1 and request.param == "before storing":
                    patch.setattr(storage, "publish_bytes", inject_failure)
                original_store(batch_df, batch_id)
            if batch_id == 1:
                inject_failure()

        job.store = store_with_failure
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job.catch_up(
                stream_table(
                    spark, str(source_dir.parent), table_name, files_per_batch=1
                )
            )
        job = job_factory(str(tmp_path / "job"))
        job.catch_up(
            stream_table(spark, str(source_dir.parent), table_name, files_per_batch=1)
        )
        return job

    return run


def expected_by_sql(
    base_dir: Path, table_name: str, batches: list[list[tuple]], sql: str
):
    return run_sql(
        write_tables(
            base_dir / "whole", **{table_name: list(itertools.chain(*batches))}
        ),
        sql,
    )


def test_upload_progress_deduplicates_late_events(spark, run_with_a_stop, tmp_path):
    first = (1, "scaled/a", at(0.1), at(0.2), b"abc")
    failed = (2, "scaled/b", at(0.9), at(3), None)
    recent = (3, "other", at(900), at(900), b"")
    late = (4, "scaled/c", at(0), at(999), b"d")
    batches = [[first, recent], [failed, first], [failed, late]]
    job = run_with_a_stop(
        lambda job_dir: UploadProgress(spark, job_dir), "image_uploads", batches
    )
    expected = expected_by_sql(
        tmp_path, "image_uploads", batches, streams.UPLOAD_PROGRESS_SQL
    )
    assert_same_rows(job.result().toArrow(), expected)


def test_bucket_status_handles_late_arriving_listing_rows(
    spark, run_with_a_stop, tmp_path
):
    def make_listing(bucket: str, hour: int, keys: str) -> list[tuple]:
        return [(bucket, at(hour), key, 1, None) for key in keys]

    batches = [
        make_listing("x", 3, "ab") + make_listing("y", 1, "a"),
        make_listing("x", 1, "a") + make_listing("z", 1, "ab"),
        make_listing("x", 2, "abcc") + make_listing("x", 3, "bcd"),
    ]
    job = run_with_a_stop(
        lambda job_dir: BucketStatus(spark, job_dir), "bucket_listing", batches
    )
    expected = expected_by_sql(
        tmp_path, "bucket_listing", batches, streams.BUCKET_STATUS_SQL
    )
    assert_same_rows(job.result().toArrow(), expected)


def test_late_arriving_archive_does_not_overwrite_newer_files(
    spark, run_with_a_stop, tmp_path
):
    batches = [
        file_rows(
            {"m.zip": archive([("scaled/a", b"m"), ("scaled/b", b"m")])}, hours=5
        ),
        file_rows(
            {
                "z.zip": archive([("scaled/b", b"z"), ("scaled/../x", b"")]),
                "bad.zip": b"no zip",
            },
            hours=5,
        ),
        file_rows(
            {
                "zz.zip": archive(
                    [("scaled/a", b"old"), ("scaled/b", b"old"), ("scaled/c", b"old")]
                )
            },
            hours=1,
        ),
    ]
    output_dir = str(tmp_path / "tree")
    job = run_with_a_stop(
        lambda job_dir: ArchiveIngest(spark, job_dir, output_dir),
        "dataset_archives",
        batches,
    )
    assert read_tree(tmp_path / "tree") == {
        "scaled/a": b"m",
        "scaled/b": b"z",
        "scaled/c": b"old",
    }
    assert [row.archive for row in job.result().orderBy("path").collect()] == [
        "m.zip",
        "z.zip",
        "zz.zip",
    ]
    assert sorted(row.reason for row in job.quarantine.read().collect()) == [
        "unreadable",
        "unsafe",
    ]


def test_feature_ingest_keeps_only_latest_upload_per_path(
    spark, run_with_a_stop, network
):
    def make_upload(
        upload_id: int, name: str, hour: int, content: bytes | None = b"picture"
    ) -> tuple:
        content = (
            encode_png(random_image(upload_id)) if content == b"picture" else content
        )
        return upload_id, f"Training/c/{name}.jpg", at(hour), at(9), content

    batches = [
        [
            make_upload(1, "newest first", 5),
            make_upload(2, "tie", 1),
            make_upload(3, "spoiled", 1),
            make_upload(4, "mended", 1, b"<html>"),
        ],
        [
            make_upload(5, "newest first", 4),
            make_upload(6, "tie", 1),
            make_upload(7, "spoiled", 3, b""),
            make_upload(8, "_hidden", 1),
        ],
        [
            make_upload(9, "tie", 8, None),
            make_upload(2, "tie", 1),
            make_upload(10, "spoiled", 2),
            make_upload(11, "mended", 2),
        ],
        [make_upload(11, "mended", 2)],
    ]
    job = run_with_a_stop(
        lambda job_dir: FeatureIngest(spark, job_dir, network, "Training"),
        "image_uploads",
        batches,
    )
    rows_by_id = collect_by_key(job.result(), "upload_id")
    assert rows_by_id.keys() == {1, 6, 11}
    for upload_id, row in rows_by_id.items():
        assert_allclose(
            row["features"],
            expected_features(random_image(upload_id)),
            rtol=1e-4,
            atol=1e-5,
        )
    assert collect_by_key(job.quarantine.read(), "upload_id").keys() == {4, 7}


def test_running_scaler_counts_each_row_exactly_once(spark, run_with_a_stop):
    job = run_with_a_stop(
        lambda job_dir: RunningScaler(spark, job_dir, 5),
        "image_features",
        FEATURE_BATCHES,
    )
    expected = [
        np.full(5, 30),
        MATRIX.mean(axis=0),
        MATRIX.std(axis=0, ddof=1),
        MATRIX.min(axis=0),
        MATRIX.max(axis=0),
    ]
    assert_allclose(
        job.result().orderBy("dim").drop("dim").collect(), np.transpose(expected)
    )
    assert job.scalers.latest(before=3).count == 20


def test_incremental_pca_matches_batch_fit(spark, run_with_a_stop):
    job = run_with_a_stop(
        lambda job_dir: RunningReducer(spark, job_dir, 5, 3),
        "image_features",
        FEATURE_BATCHES,
    )
    assert_allclose(
        column(collect_rows(job.result().orderBy("component")), "eigenvalue"),
        ReferencePCA(MATRIX).eigenvalues[:3],
    )
    assert_allclose(
        job.reducers.latest().components, ReferencePCA(MATRIX).components[:3], atol=1e-9
    )


def test_incremental_pca_returns_no_rows_for_single_image(spark, tmp_path):
    stream_df = stream_table(
        spark, write_tables(tmp_path, image_features=FEATURES[:1]), "image_features"
    )
    assert (
        RunningReducer(spark, str(tmp_path / "job"), 5, 3).catch_up(stream_df).isEmpty()
    )


def test_projection_appends_each_row_exactly_once(spark, run_with_a_stop, tmp_path):
    model_path = str(tmp_path / "reducer.npz")
    save_model(spark, Reducer.from_moments(Moments.of(MATRIX[:10]), 2), model_path)
    job = run_with_a_stop(
        lambda job_dir: Projection(spark, job_dir, model_path),
        "image_features",
        FEATURE_BATCHES,
    )
    scores = column(collect_rows(job.result().orderBy("path")), "pca_features")
    assert_allclose(scores, ReferencePCA(MATRIX[:10]).scores(MATRIX, 2), atol=1e-6)
    assert collect_by_key(
        spark.read.parquet(job.outputs.quarantine("features"))
    ).keys() == {"short", "null"}
