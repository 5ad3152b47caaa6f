"""Tests for directory tree scanning and image decoding. All test files, valid or corrupted, are synthetic."""

import struct

import numpy as np
import pytest

from pixelfold.functions import formats
from pixelfold.operators import images
from pixelfold.plans.extraction import validate_images
from pixelfold.sources.folders import Folder, open_location, writing_to
from pixelfold.sources.images import read_images
from pixelfold.sources.tree import FileTree, count_files, read_files, write_files
from tests.support.files import (
    encode_bmp,
    encode_jpeg,
    random_image,
    encode_png,
    png_chunk,
    read_tree,
    write_tree,
)
from tests.support.tables import (
    at,
    collect_by_key,
    file_rows,
    make_df,
    get_executed_plan,
)

SCANNED_PATHS = [
    "a b/1.jpg",
    "a b /1.jpg",
    "c/deep/2.jpg",
    "3.jpg",
    "k=v/4.jpg",
    "5%20+%/#?.jpg",
    "\U0001f34b/[6].jpg",
]
SCANNED_PATHS += ["a:b/12:30.jpg"]
SKIPPED_PATHS = [
    "c/2.JPG",
    "c/3.jpeg",
    "c/4.jpg.txt",
    "c/_5.jpg",
    "c/.6.jpg",
    "_h/7.jpg",
    ".h/8.jpg",
    "_k=v/9.jpg",
]


@pytest.fixture
def root(tmp_path) -> str:
    files = dict.fromkeys(SCANNED_PATHS + SKIPPED_PATHS, b"x") | {"c/empty.jpg": b""}
    return write_tree(tmp_path / "_up" / "odd [root] {50%} é", files)


@pytest.fixture(scope="module")
def samples(spark) -> dict[str, tuple[bytes, str | None]]:
    """Map each sample name to its file content and expected validation problem, or None if it is valid."""
    colour_jpeg = encode_jpeg(spark, random_image(1, 40, 40))
    grey_pixels = random_image(2, channels=1)
    thumbnail = encode_jpeg(spark, random_image(3))
    with_thumbnail = (
        colour_jpeg[:20]
        + b"\xff\xe1"
        + struct.pack(">H", len(thumbnail) + 2)
        + thumbnail
        + colour_jpeg[20:]
    )
    valid_png = encode_png(random_image(4))
    return {
        "colour": (colour_jpeg, None),
        "padded": (colour_jpeg + b"\0\xff\xda trailing bytes", None),
        "thumbnail": (with_thumbnail + b"\0", None),
        "png": (valid_png, None),
        "colour key": (
            valid_png[:33] + png_chunk(b"tRNS", bytes(6)) + valid_png[33:],
            None,
        ),
        "bmp": (encode_bmp(random_image(5)), None),
        "grey": (encode_jpeg(spark, grey_pixels), "grey"),
        "grey png": (encode_png(grey_pixels), "grey"),
        "alpha": (encode_png(random_image(6, channels=4)), "alpha"),
        "grey alpha": (encode_png(random_image(7, channels=2)), "alpha"),
        "no end marker": (colour_jpeg[:-2], "damaged"),
        "cut in pixels": (colour_jpeg[:-200], "damaged"),
        "cut after thumbnail": (with_thumbnail[:-200], "damaged"),
        "cut in header": (colour_jpeg[:50], "damaged"),
        "only markers": (b"\xff\xd8\xff\xd9", "damaged"),
        "endless header": (b"\xff\xd8\xff\xe0\xff\xd9 and more", "damaged"),
        "png without end": (valid_png[:-12], "damaged"),
        "scrambled png": (valid_png[:41] + bytes(30) + valid_png[71:], "damaged"),
        "deep grey png": (encode_png(grey_pixels.astype(">u2")), "grey"),
        "cut bmp": (encode_bmp(random_image(5))[:-1], "damaged"),
        "two letters": (b"BM", "damaged"),
        "error page": (b"<html>busy</html>", "not_image"),
        "gif": (
            b"GIF89a\1\0\1\0\x80\0\0\0\0\0\xff\xff\xff,\0\0\0\0\1\0\1\0\0\2\2D\1\0;",
            "not_image",
        ),
    }


@pytest.fixture
def sample_tree(samples, tmp_path) -> FileTree:
    return FileTree(
        write_tree(
            tmp_path / "tree",
            {f"c/{name}.jpg": content for name, (content, _) in samples.items()},
        )
    )


def test_scan_finds_visible_files_with_verbatim_paths_and_labels(spark, root):
    files_df = read_files(spark, FileTree(root))
    assert files_df.columns == [
        "path",
        "label",
        "modification_time",
        "length",
        "content",
    ]
    assert {row.path: row.label for row in files_df.collect()} == {
        p: f"{root}/{p}".split("/")[-2] for p in SCANNED_PATHS
    }


@pytest.mark.parametrize("pattern", ["*.jpg", "*.{JPG,jpeg}", "[!1-3].jp?", r"\[*"])
def test_path_filter_matches_scan_results(spark, root, pattern):
    tree = FileTree(root, pattern=pattern)
    matched_df = spark.createDataFrame(
        [(path,) for path in SCANNED_PATHS + SKIPPED_PATHS], "path string"
    ).where(tree.holds("path"))
    assert (
        collect_by_key(matched_df).keys()
        == collect_by_key(read_files(spark, tree)).keys()
        != set()
    )


def test_count_files_includes_hidden_and_empty_files(spark, root):
    expected_counts = {
        root: len(SCANNED_PATHS + SKIPPED_PATHS) + 1,
        f"{root}/c": 7,
        f"{root}/missing": 0,
    }
    assert dict(count_files(spark, list(expected_counts)).collect()) == expected_counts


@pytest.mark.parametrize("effort", [1, 108, 300])
def test_listing_split_across_jobs_finds_same_files(spark, root, monkeypatch, effort):
    monkeypatch.setattr("pixelfold.sources.tree.LISTING_EFFORT", effort)
    listing_df = FileTree(root).listing(spark)
    assert sorted(row.path for row in listing_df.collect()) == sorted(SCANNED_PATHS)
    assert get_executed_plan(listing_df).count("FileScan") > 1


def test_read_files_raises_on_missing_directory(spark, root):
    with pytest.raises(FileNotFoundError, match="missing"):
        read_files(spark, FileTree(root, "missing"))


def test_write_files_preserves_content_and_modification_time(spark, tmp_path):
    files = {path: path.encode() for path in [*SCANNED_PATHS, "not zipped.gz"]}
    assert write_files(
        make_df(spark, "image_files", file_rows(files, hours=7)), str(tmp_path)
    ) == len(files)
    assert read_tree(tmp_path) == files
    assert {
        row["modification_time"]
        for row in collect_by_key(read_files(spark, FileTree(str(tmp_path)))).values()
    } == {at(7)}


@pytest.mark.parametrize(
    "path", ["../out", "/absolute", "a/../../out", "a//b", "a/./b"]
)
def test_folder_write_rejects_unsafe_paths(tmp_path, path):
    with pytest.raises(ValueError, match="not a plain relative path"):
        Folder(f"file:{tmp_path}/inside").write(path, [b"x"])
    assert read_tree(tmp_path) == {}


def test_retried_write_leaves_no_partial_or_extra_files(tmp_path):
    def yield_then_fail():
        yield b"half"
        raise ConnectionError

    folder = Folder(f"file:{tmp_path}")
    with pytest.raises(ConnectionError):
        folder.write("a/b", yield_then_fail())
    assert not (tmp_path / "a" / "b").exists()
    folder.write("a/b", [b"whole"])
    assert read_tree(tmp_path) == {"a/b": b"whole"}


def test_concurrent_writes_to_same_file_both_succeed(tmp_path):
    def yield_with_concurrent_write():
        yield from (b"a", b"b", b"c")
        Folder(f"file:{tmp_path}").write("file", [b"abcd"])
        yield b"d"

    Folder(f"file:{tmp_path}").write("file", yield_with_concurrent_write())
    assert read_tree(tmp_path) == {"file": b"abcd"}


def test_orphaned_staging_files_are_removed_when_job_ends(spark, tmp_path):
    with writing_to(spark, str(tmp_path)) as open_folder:
        open_folder().write("a/b", [b"whole"])
        (next(tmp_path.glob(".drafts-*")) / "lost.part").write_bytes(b"half")
    assert read_tree(tmp_path) == {"a/b": b"whole"}


def test_remote_storage_write_is_atomic():
    def yield_then_fail():
        yield from (b"a", b"b", b"c")
        raise ConnectionError

    folder = Folder("mock:///store")
    folder.write("a/b", [b"old"], modified_micros=1)
    with pytest.raises(ConnectionError):
        folder.write("a/b", yield_then_fail())
    assert Folder("mock:///store").read("a/b") == b"old"
    assert [
        [info.base_name for info in folder.children(path)] for path in ("", "a")
    ] == [["a"], ["b"]]


def test_local_locations_are_not_percent_decoded():
    assert open_location("file:/data/50%20off")[1] == "/data/50%20off"


def test_validation_records_problem_for_each_quarantined_file(
    spark, samples, sample_tree, tmp_path
):
    validate_images(read_files(spark, sample_tree), str(tmp_path / "quarantine"))
    problems_by_path = {
        row.path: row.problem
        for row in spark.read.parquet(str(tmp_path / "quarantine")).collect()
    }
    assert problems_by_path == {
        f"c/{name}.jpg": problem for name, (_, problem) in samples.items() if problem
    }


def test_strict_validation_raises_with_file_path(spark, sample_tree, tmp_path):
    with pytest.raises(ValueError, match="c/alpha.jpg: alpha"):
        validate_images(
            read_files(spark, sample_tree), str(tmp_path / "quarantine"), strict=True
        )


def test_decoding_is_exact_for_lossless_formats_and_approximate_for_jpeg(
    spark, tmp_path
):
    arrays = {
        f"{channels}.jpg": random_image(channels, channels=channels)
        for channels in (1, 2, 3, 4)
    }
    solid_image = np.full((16, 24, 3), [200, 100, 50], np.uint8)
    files = {name: encode_png(pixels) for name, pixels in arrays.items()}
    root = write_tree(
        tmp_path,
        files
        | {
            "bmp.jpg": encode_bmp(arrays["3.jpg"]),
            "solid.jpg": encode_jpeg(spark, solid_image),
        },
    )
    image_stats = collect_by_key(
        images.describe_files(read_files(spark, FileTree(root)))
    )
    for name, pixels in (
        arrays | {"bmp.jpg": arrays["3.jpg"], "solid.jpg": solid_image}
    ).items():
        rgb = pixels[:, :, [0, 1, 2] if pixels.shape[2] > 2 else [0, 0, 0]]
        channels = 4 if pixels.shape[2] == 2 else pixels.shape[2]
        expected = [
            True,
            *rgb.shape[:2],
            channels,
            *rgb.mean(axis=(0, 1)),
            rgb[:5, :4].mean(),
        ]
        assert list(image_stats[name].values())[1:] == pytest.approx(
            expected, rel=0.01 if name == "solid.jpg" else 1e-12
        )


def test_read_images_can_drop_undecodable_files(spark, samples, sample_tree):
    expected = {
        f"c/{name}.jpg"
        for name, (_, problem) in samples.items()
        if problem in (None, "grey", "alpha")
    }
    assert (
        collect_by_key(read_images(spark, sample_tree, on_error="drop")).keys()
        == expected
    )


@pytest.mark.parametrize("name", ["cut in pixels", "scrambled png"])
def test_read_images_raises_with_path_of_corrupted_file(spark, sample_tree, name):
    with pytest.raises(Exception, match=f"c/{name}.jpg: damaged"):
        read_images(
            spark, FileTree(sample_tree.root, pattern=f"{{bmp,{name}}}.jpg")
        ).collect()


def test_images_truncated_at_any_offset_are_rejected(spark, samples):
    contents = [samples[name][0] for name in ("colour", "png", "bmp")]
    truncated_df = spark.createDataFrame(
        [(data[:size],) for data in contents for size in range(len(data))],
        "content binary",
    )
    assert truncated_df.where(formats.detect_format_error("content").isNull()).isEmpty()


def test_decoding_uses_high_byte_of_16_bit_samples_and_expands_palettes(spark):
    arrays = {
        str(channels): random_image(channels, channels=channels)
        for channels in (1, 2, 3, 4)
    }
    input_files = {
        name: encode_png((256 * pixels.astype(int) + 200).astype(">u2"))
        for name, pixels in arrays.items()
    }
    palette = random_image(9, 256, 1)
    index_png = encode_png(arrays["1"])
    header = png_chunk(b"IHDR", index_png[16:25] + b"\3" + index_png[26:29])
    input_files["palette"] = (
        index_png[:8] + header + png_chunk(b"PLTE", palette.tobytes()) + index_png[33:]
    )
    reference_files = {
        name: encode_png(pixels)
        for name, pixels in (
            arrays | {"palette": palette[arrays["1"][..., 0], 0]}
        ).items()
    }
    actual_df, expected_df = (
        images.describe_files(make_df(spark, "image_files", file_rows(files)))
        for files in (input_files, reference_files)
    )
    assert collect_by_key(actual_df) == collect_by_key(expected_df.where("decodable"))
