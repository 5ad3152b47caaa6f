"""Tests for archive staging. All archives are synthetic, including those with corrupt data or malicious paths."""

import zipfile

import pytest
from pyspark.sql import functions as F

from pixelfold.plans.outputs import Outputs
from pixelfold.plans.staging import audit_archives, stage_archives, unpack
from pixelfold.sources.archives import (
    DATASET_FOLDERS,
    find_archives,
    list_members,
    verify_members,
)
from pixelfold.sources.tables import scratch_tables
from pixelfold.sources.tree import write_files
from pixelfold.streaming.ingest import ArchiveIngest
from tests.support.files import archive, random_image, read_tree
from tests.support.tables import at, file_rows, make_df

LARGE_CONTENT = random_image(0, 1000, 1000).tobytes()
MIXED_ARCHIVE = archive(
    [
        ("scaled/", b""),
        ("scaled/twice", b"first"),
        ("scaled/twice", b"last"),
        ("scaled/_hidden/.empty", b""),
        ("originals/pêche +%20.gz", b"verbatim"),
        ("scaled/shared", b"from mixed"),
        ("scaled/rotten", b"PRISTINE"),
        ("scaled/../../escape", b"x"),
        ("/scaled/absolute", b"x"),
        ("scaled-old/a", b"x"),
        ("Scaled/a", b"x"),
    ],
    zipfile.ZIP_STORED,
).replace(b"PRISTINE", b"SPOILED!")
ARCHIVES = [
    *file_rows(
        {
            "z-old.zip": archive(
                [("scaled/shared", b"old"), ("scaled/rotten", b"older but whole")]
            )
        },
        hours=1,
    ),
    *file_rows(
        {
            "a.zip": archive(
                [("scaled/shared", b"from a"), ("scaled/large", LARGE_CONTENT)]
            )
        },
        hours=2,
    ),
    *file_rows(
        {
            "mixed.zip": MIXED_ARCHIVE,
            "cut.zip": MIXED_ARCHIVE[:-30],
            "text.zip": b"no zip",
            "bare.zip": archive([]),
        },
        hours=2,
    ),
]
EXPECTED_TREE = {
    "scaled/twice": b"last",
    "scaled/_hidden/.empty": b"",
    "originals/pêche +%20.gz": b"verbatim",
    "scaled/shared": b"from mixed",
    "scaled/rotten": b"older but whole",
    "scaled/large": LARGE_CONTENT,
}


@pytest.fixture(params=["in a table", "as files"])
def deliver(request, spark, tmp_path):
    """Return a factory that builds the staging input DataFrame from archive rows."""

    def make_input_df(rows: list[tuple]):
        archives_df = make_df(spark, "dataset_archives", rows)
        if request.param == "in a table":
            return archives_df
        write_files(archives_df, str(tmp_path / "in box"))
        return find_archives(spark, str(tmp_path / "in box"))

    return make_input_df


def collect_with_archive_basename(df) -> set[tuple]:
    return set(
        df.withColumn("archive", F.substring_index("archive", "/", -1)).collect()
    )


def test_audit_archives(deliver):
    assert collect_with_archive_basename(audit_archives(deliver(ARCHIVES))) == {
        ("z-old.zip", True, 2, 0, 0, 0, 2, 18),
        ("a.zip", True, 2, 0, 0, 0, 2, 3_000_006),
        ("mixed.zip", True, 10, 2, 2, 1, 5, 27),
        ("bare.zip", True, 0, 0, 0, 0, 0, 0),
        ("cut.zip", False, *[None] * 6),
        ("text.zip", False, *[None] * 6),
    }


def test_staging_writes_latest_valid_members_and_is_idempotent_in_any_order(
    spark, deliver, tmp_path
):
    outputs = Outputs(str(tmp_path / "out"))
    for rows in (ARCHIVES, ARCHIVES[::-1]):
        staged = stage_archives(
            deliver(rows), str(tmp_path / "store" / "tree"), outputs
        )
        assert read_tree(tmp_path / "store") == {
            f"tree/{path}": content for path, content in EXPECTED_TREE.items()
        }
        assert staged.n_files == staged.manifest.count() == len(EXPECTED_TREE)
        assert collect_with_archive_basename(
            spark.read.parquet(outputs.quarantine("archives")).drop("entry_no")
        ) == {
            ("cut.zip", None, "unreadable"),
            ("text.zip", None, "unreadable"),
            ("mixed.zip", "scaled/rotten", "damaged"),
            ("mixed.zip", "scaled/../../escape", "unsafe"),
            ("mixed.zip", "/scaled/absolute", "unsafe"),
        }
    assert (tmp_path / "store/tree/scaled/rotten").stat().st_mtime == at(1).timestamp()


@pytest.mark.parametrize("files_per_task", [1000, 3])
def test_staging_handles_malformed_and_conflicting_paths_for_any_task_count(
    spark, tmp_path, monkeypatch, files_per_task
):
    monkeypatch.setattr("pixelfold.sources.tree.FILES_PER_TASK", files_per_task)
    nested_paths = [f"scaled/{index}/deep/inner" for index in range(20)]
    rejected = {f"scaled/{index}": "needed_as_folder" for index in range(20)}
    rejected |= {"scaled/" + "é" * 128: "bad_name", "scaled/spared/rotten": "damaged"}
    names = [
        "scaled/a",
        "scaled/./a",
        "scaled//b",
        "scaled/spared",
        *nested_paths,
        *rejected,
    ]
    members = [
        (name, b"PRISTINE" if name.endswith("rotten") else name.encode())
        for name in names
    ]
    content = archive(members, zipfile.ZIP_STORED).replace(b"PRISTINE", b"SPOILED!")
    outputs = Outputs(str(tmp_path / "out"))
    archives_df = make_df(spark, "dataset_archives", file_rows({"odd.zip": content}))
    staged = stage_archives(archives_df, f"{tmp_path}/tree", outputs)
    expected = {name: name for name in [*nested_paths, "scaled/spared"]} | {
        "scaled/a": "scaled/./a",
        "scaled/b": "scaled//b",
    }
    assert read_tree(tmp_path / "tree") == {
        location: name.encode() for location, name in expected.items()
    }
    assert dict(staged.manifest.select("location", "path").collect()) == expected
    assert (
        dict(
            spark.read.parquet(outputs.quarantine("archives"))
            .select("path", "reason")
            .collect()
        )
        == rejected
    )


def test_later_batch_with_conflicting_paths_preserves_existing_files(spark, tmp_path):
    job = ArchiveIngest(spark, str(tmp_path / "job"), str(tmp_path / "tree"))
    for batch_id, names in enumerate(
        [["scaled/file", "scaled/folder/a"], ["scaled/file/a", "scaled/folder"]]
    ):
        rows = file_rows(
            {f"{batch_id}.zip": archive([(name, b"x") for name in names])},
            hours=batch_id,
        )
        job.store(make_df(spark, "dataset_archives", rows), batch_id)
    assert read_tree(tmp_path / "tree").keys() == {"scaled/file", "scaled/folder/a"}
    reasons = dict(job.quarantine.read().select("path", "reason").collect())
    assert reasons == {
        "scaled/file/a": "under_a_file",
        "scaled/folder": "needed_as_folder",
    }


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_single_byte_corruption_does_not_fail_job_or_yield_corrupt_content(
    deliver, method
):
    valid_zip = archive([("scaled/a", b"some bytes, " * 5)], method)
    corrupted_zips = {
        f"{offset}-{mask}.zip": valid_zip[:offset]
        + bytes([valid_zip[offset] ^ mask])
        + valid_zip[offset + 1 :]
        for offset in range(len(valid_zip))
        for mask in (0x01, 0xFF)
    }
    members = verify_members(
        list_members(deliver(file_rows(corrupted_zips | {"whole.zip": valid_zip})))
    ).collect()
    assert len({member.archive for member in members}) == len(corrupted_zips) + 1
    assert len({member.sha256 for member in members if member.status == "good"}) == 1


def test_large_archive_is_unpacked_across_all_cores(spark, deliver, tmp_path):
    members = [
        (f"scaled/{index}", random_image(index).tobytes()) for index in range(2000)
    ]
    archives_df = deliver(file_rows({"all.zip": archive(members)}))
    with scratch_tables(spark, "test") as materialize:
        written_df, _ = unpack(
            archives_df, f"{tmp_path}/tree", DATASET_FOLDERS, materialize
        )
        files_per_task = [
            row["count"]
            for row in written_df.groupBy(F.input_file_name()).count().collect()
        ]
    assert (
        len(files_per_task) == spark.sparkContext.defaultParallelism
        and sum(files_per_task) == 2000
    )
