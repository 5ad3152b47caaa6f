"""Synthetic edge-case tables with ties, nulls, duplicates, unusual names and one skewed key."""

import math
from pathlib import Path

import numpy as np

from tests.support.tables import at, file_rows, write_tables

LABELS = [
    "plum",
    "Plum",
    "plum ",
    "0042",
    'a, "b"',
    "50%20+off",
    "k=v",
    "pêche",
    "pêche",
    "\U0001f34b",
    "Ａ",
]
HEADER = ",".join(["label", *(f"f_{index}" for index in range(50))])


def _files() -> list[tuple]:
    files = {
        f"scaled/Training/{label}/{index}.jpg": b"x" * (index + 1)
        for index, label in enumerate(LABELS)
    }
    paths = [
        "top.jpg",
        "scaled/second.jpg",
        "scaled/Training/shallow.jpg",
        "scaled/Training/plum/deep/1.jpg",
        "scaled/Training/plum/upper.JPG",
        "scaled/Training/plum/_hidden.jpg",
        "scaled/Training/_old=1/hidden.jpg",
        "scaled/Training/.thumbs/hidden.png",
        "scaled/Training-old/plum/1.jpg",
        "scaled/Test/only here/1.jpg",
        "scaled/Test/plum/1.jpg",
    ]
    return file_rows(
        files | dict.fromkeys(paths, b"same") | {"scaled/Training/plum/empty.jpg": b""},
        hours=5,
    )


def _make_upload_rows() -> list[tuple]:
    rows = [
        (1, "top.jpg", at(5), at(5), b"SAME"),
        (2, "scaled/second.jpg", at(4), at(5), b"longer"),
        (3, "scaled/Test/plum/1.jpg", at(6), at(7.001), b"same"),
        (4, "new", at(1.5), at(900), b"loses the tie"),
        (5, "new", at(1.5), at(1), b""),
        (6, "new", at(9), at(9), None),
        (7, "/absolute", at(-0.25), at(0), b"kept in a table"),
        (8, "scaled/failed.jpg", at(1), at(2), None),
    ]
    return rows + rows[2:6]


def _make_listing_rows() -> list[tuple]:
    image_prefix = "harvest/Training/plum/"
    rows = [
        ("once", at(1), "Test/", None, None),
        ("once", at(1), "", 1, at(0)),
        ("once", at(1), "/a//b\n/c", 2, at(0)),
        ("hot", at(1), "gone and back", 1, at(0)),
        ("hot", at(3), "gone and back", 1, at(0)),
        ("hot", at(1), "size unknown", 1, at(0)),
        ("hot", at(2), "size unknown", None, at(0)),
        ("hot", at(3), "size unknown", 2, at(1)),
        ("hot", at(2), "test/lower", 5 * 2**30, None),
        ("hot", at(3), "test/lower", 6 * 2**30, None),
        ("hot", at(3), f"{image_prefix}_hidden.jpg", 1, at(0)),
        *(
            ("hot", at(3), f"{image_prefix}{index}.jpg", [0, None, 7][index % 3], at(0))
            for index in range(90)
        ),
    ]
    return rows + rows[::3]


def _make_vector_rows(dim: int) -> list[tuple]:
    """Build low-cardinality vectors to force distance ties; a third of the rows share the same vector and label."""
    rng = np.random.default_rng(dim)
    vectors = rng.integers(-3, 4, (70, dim)).astype(float)
    vectors[:, 3:-1] = 1.5
    vectors[::3] = vectors[0]
    labels = [
        "plum" if index % 3 == 0 else [*LABELS, None, "", " \t"][index % 14]
        for index in range(70)
    ]
    valid = vectors[1].tolist()
    invalid = [
        None,
        [],
        valid[1:],
        [*valid, 1.0],
        [math.inf, None, *valid[2:]],
        [*valid[1:], math.nan],
        [-math.inf] * dim,
    ]
    rows = [
        *zip(labels, vectors.tolist()),
        *(("plum", vector) for vector in invalid),
        ("long " * 70, valid),
    ]
    splits = ["Training", "Training", "Training", "Test"]
    return [
        (f"store://hot/harvest/{splits[index % 4]}/plum/{index}.jpg", *row)
        for index, row in enumerate(rows)
    ]


def _make_csv_line_rows() -> list[tuple]:
    suffix = ",1" * 49
    first_values = [
        "",
        "NaN",
        "-Infinity",
        "1.0E-5",
        '"2"',
        ".5",
        "+3.",
        "1e99",
        "n/a",
        "1f",
        "0x1p3",
        " 1",
        "Inf",
        "1e",
    ]
    labels = ["", '""', " padded ", r'"a, \"b\""', "#1", "label", 'mid"quote']
    lines = [HEADER, "", " ", "cut,1", f"long,1,1{suffix}", HEADER + " "]
    lines += [f"plum,{value}{suffix}" for value in first_values] + [
        f"{label},1{suffix}" for label in labels
    ]
    return [
        ("old.csv", line_number, line) for line_number, line in enumerate(lines * 2, 1)
    ]


def write_edge_case_tables(output_dir: Path) -> str:
    return write_tables(
        output_dir,
        image_files=_files(),
        image_uploads=_make_upload_rows(),
        bucket_listing=_make_listing_rows(),
        image_features=_make_vector_rows(1280),
        reduced_features=_make_vector_rows(50),
        export_lines=_make_csv_line_rows(),
    )
