"""Tests for Parquet and CSV output and keyed table upserts."""

import itertools
import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pixelfold import runtime, storage
from pixelfold.sources import concatenation, keyed_table, wide_csv
from pixelfold.sources.keyed_table import KeyedTable
from pixelfold.sources.tables import check_row_counts, write_parquet
from tests.support.tables import make_df, get_executed_plan

SPECIAL_CHARACTERS = [",", '"', "\\", " ", "#", "a", "\x01", "é", "\N{NO-BREAK SPACE}"]
LEGACY_FORMAT_KEY = "spark.sql.parquet.writeLegacyFormat"


def all_labels(alphabet: list[str], max_length: int) -> list[str]:
    return [
        "".join(chars)
        for size in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=size)
    ]


def make_labelled_df(spark, labels: list):
    return make_df(
        spark,
        "reduced_features",
        [("", label, [index]) for index, label in enumerate(labels)],
    )


def test_write_parquet_uses_legacy_format_and_restores_conf(spark, tmp_path):
    for _ in range(2):
        assert (
            write_parquet(
                make_labelled_df(spark, ["a"]).coalesce(1),
                str(tmp_path / "out"),
                legacy=True,
            ).count()
            == 1
        )
    (file,) = (tmp_path / "out").glob("*.parquet")
    assert pq.ParquetFile(file).schema.column(2).path == "pca_features.bag.array"
    assert spark.conf.get(LEGACY_FORMAT_KEY, None) is None


def test_row_count_mismatch_error_includes_output_name(spark):
    with pytest.raises(RuntimeError, match="the csv output has 2 rows instead of 3"):
        check_row_counts(3, parquet=spark.range(3), csv=spark.range(2))


def test_write_csv_overwrites_output_with_single_file_and_header(spark, tmp_path):
    for labels in (["old"] * 9, ["a", "b", "c"]):
        wide_csv.write_csv(
            make_labelled_df(spark, labels).repartition(3), str(tmp_path / "out"), 2
        )
    (file,) = (tmp_path / "out").glob("*.csv")
    header, *lines = file.read_text().splitlines()
    assert (header, sorted(lines)) == ("label,f_0,f_1", ["a,0.0,", "b,1.0,", "c,2.0,"])


@pytest.mark.parametrize("n_rows", [0, 300])
def test_parallel_csv_write_matches_sequential_write(
    spark, tmp_path, monkeypatch, n_rows
):
    monkeypatch.setattr(concatenation, "RANGE_BYTES", 500)
    df = make_labelled_df(spark, [f"é,{index}" for index in range(n_rows)]).repartition(
        3
    )
    assert wide_csv.write_csv(df, str(tmp_path / "many"), 2).count() == n_rows
    monkeypatch.setattr(wide_csv, "_write_side_by_side", wide_csv._write_sequentially)
    assert wide_csv.write_csv(df, str(tmp_path / "one"), 2).count() == n_rows
    parallel, sequential = (
        (tmp_path / name / wide_csv.SINGLE_FILE_NAME).read_bytes().split(b"\n")
        for name in ("many", "one")
    )
    assert parallel[0] == b"label,f_0,f_1" and sorted(parallel) == sorted(sequential)
    assert sorted(file.name for file in (tmp_path / "many").glob("[!.]*")) == [
        "_SUCCESS",
        wide_csv.SINGLE_FILE_NAME,
    ]


def test_csv_roundtrip_preserves_floats(spark, tmp_path):
    values = (
        np.random.default_rng(0)
        .integers(0, 2**32, 20_000, dtype=np.uint32)
        .view(np.float32)
    )
    values = np.r_[
        values[np.isfinite(values)], math.nan, math.inf, -math.inf, -0.0
    ].astype(np.float32)
    df = make_df(spark, "reduced_features", [("", None, [value]) for value in values])
    actual = (
        wide_csv.write_csv(df, str(tmp_path / "out"), 1).toArrow()["f_0"].to_numpy()
    )
    np.testing.assert_array_equal(np.sort(actual), np.sort(values))


@pytest.mark.parametrize("single_file", [True, False])
@pytest.mark.parametrize(
    "alphabet",
    [SPECIAL_CHARACTERS, [*SPECIAL_CHARACTERS, "\n", "\r"]],
    ids=["one line", "line breaks"],
)
def test_csv_roundtrip_preserves_labels_except_surrounding_whitespace(
    spark, tmp_path, alphabet, single_file
):
    labels = [*all_labels(alphabet, 4), "label", "null", "007"]
    result_df = wide_csv.write_csv(
        make_labelled_df(spark, labels), str(tmp_path / "out"), 1, single_file
    )
    assert result_df.orderBy("f_0").toArrow()["label"].to_pylist() == [
        label.strip(" \r\n") or None for label in labels
    ]


def test_csv_with_multiline_labels_is_read_in_parallel(spark, tmp_path):
    labels = [f"<{label}>" for label in all_labels(['"', "\\", ",", "\n", "\r"], 3)]
    # Synthetic labels that resemble headers, rows, comments or malformed text.
    labels += [
        "a\nlabel,f_0\nb,1.0\nc",
        "longer than a split\n" * 40 + "\\",
        "a\\",
        "a\0\nb",
        "#\n#",
    ]
    labels += ["\ufeffa", "a\uffffb", "a\uffff\nb"]
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "200",
        "spark.sql.adaptive.enabled": "false",
    }
    with runtime.settings(spark, small_split_conf):
        result_df = wide_csv.write_csv(
            make_labelled_df(spark, labels), str(tmp_path / "out"), 1
        )
        rows = (
            result_df.withColumn("task", F.spark_partition_id())
            .toArrow()
            .sort_by("f_0")
        )
    assert rows["label"].to_pylist() == labels
    assert np.bincount(rows["task"]).max() < len(labels) / 2


def test_write_csv_by_class_preserves_labels_in_separate_partitions(spark, tmp_path):
    labels = [
        "a",
        "A",
        "a ",
        " ",
        "0042",
        "42",
        "a/b",
        "..",
        "_x",
        "%41=",
        '"\\',
        "a\nb",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    labels += ["é" * 200, "é" * 201, "%" * 80, "\0a"]
    result_df = wide_csv.write_csv_by_class(
        make_labelled_df(spark, [*labels, "", None]), str(tmp_path / "out"), 1
    )
    assert [row.label for row in result_df.orderBy("f_0").collect()] == [
        *labels,
        None,
        None,
    ]
    assert len(list((tmp_path / "out").glob("class=*"))) == len(labels) + 1
    assert all(
        file.read_text().startswith("label,f_0\n")
        for file in (tmp_path / "out").rglob("part-*.csv")
    )


def test_parse_lines_flags_malformed_quoting(spark):
    lines_df = spark.createDataFrame(
        [('"open,1',), ('"a"b,1',), ('"' + 'long \\"' * 9000 + '",1',)],
        "line_text string",
    )
    assert [row.ok for row in wide_csv.parse_lines(lines_df, 1).collect()] == [
        False,
        False,
        True,
    ]


def test_backslash_only_escapes_quotes_and_backslashes_in_quoted_fields(spark):
    labels_by_field = {
        r'"a\\b, c"': r"a\b, c",
        r'"a\b"': r"a\b",
        r'"\\\""': r"\"",
        r"a\\b\"": r"a\\b\"",
    }
    labels_by_field |= {'""': None, " a ": " a "}
    lines_df = spark.createDataFrame(
        [(f'{field},"-1.5",,Infinity',) for field in labels_by_field],
        "line_text string",
    )
    parsed_df = wide_csv.parse_lines(lines_df, 3).select("label", "pca_features")
    assert parsed_df.collect() == [
        (label, [-1.5, None, math.inf]) for label in labels_by_field.values()
    ]


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])


def test_upserts_and_deletes_match_dict_semantics_across_compactions(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 3)
    rng, expected, snapshots = random.Random(0), {}, []
    for batch_id, batch_size in enumerate([60, 4, 4, 4, 4, 4, 40, 4]):
        changes = [
            (key, batch_id, rng.random() < 0.3)
            for key in rng.sample(range(60), batch_size)
        ]
        table.upsert(
            spark.createDataFrame(changes, "key int, value int, deleted boolean")
        )
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        snapshots.append(
            (
                table.read(),
                sorted(item for item in expected.items() if item[1] is not None),
            )
        )
    for snapshot_df, expected_rows in snapshots:
        assert sorted(snapshot_df.collect()) == expected_rows
    assert table.version == 8
    assert not any(
        part in file
        for part in table.unused_parts()
        for file in table.read().inputFiles()
    )
    assert table.unused_parts()


def test_writer_deletes_only_its_own_superseded_parts(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 2)
    monkeypatch.setattr(keyed_table, "KEPT_VERSIONS", 1)
    KeyedTable(spark, table.location, "key int, value int", ["key"]).upsert(
        spark.sql("SELECT 1 AS key, 0 AS value")
    )
    existing_parts = [str(part) for part in (tmp_path / "parts").iterdir()]
    for value in range(1, 6):
        table.upsert(spark.sql(f"SELECT 1 AS key, {value} AS value"))
    assert table.read().collect() == [(1, 5)]
    assert table.unused_parts() == existing_parts


def test_inserted_rows_are_read_without_join_and_can_be_upserted(spark, table):
    for key in (1, 2):
        table.insert(spark.createDataFrame([(key, 0)], "key int, value int"))
    assert "Join" not in get_executed_plan(table.read())
    table.upsert(spark.createDataFrame([(2, 5)], "key int, value int"))
    table.insert(spark.createDataFrame([(3, 0)], "key int, value int"))
    assert sorted(table.read().collect()) == [(1, 0), (2, 5), (3, 0)]


def test_lookup_of_stored_keys_avoids_shuffle(spark, table, tmp_path):
    table.insert(spark.range(100).selectExpr("id AS key", "0 AS value"))
    table.upsert(spark.createDataFrame([(2, 5)], "key int, value int"))
    matched_df = table.look_up(
        write_parquet(
            spark.createDataFrame([(1,), (2,), (-1,)], "key int"),
            str(tmp_path / "keys"),
        )
    )
    assert "hashpartitioning" not in get_executed_plan(matched_df)
    assert sorted(matched_df.collect()) == [(1, 0), (2, 5)]


def test_failed_or_empty_upsert_leaves_table_unchanged(spark, table):
    assert table.read().isEmpty()
    df = spark.range(4, numPartitions=2).selectExpr("id AS key", "0 AS value")
    table.upsert(df)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            df.withColumn(
                "value", F.when(F.col("key") < 3, 1).otherwise(F.raise_error("stopped"))
            )
        )
    table.upsert(df.limit(0))
    assert (table.version, [row.value for row in table.read().collect()]) == (
        1,
        [0] * 4,
    )


def test_rolling_files_retention_ignores_preexisting_files(spark, tmp_path):
    (tmp_path / "0").write_bytes(b"from an earlier run")
    rolling_files = storage.RollingFiles(spark, n_kept=2)
    for name in "1234":
        rolling_files.publish(str(tmp_path / name), b"")
    assert storage.list_names(spark, str(tmp_path)) == ["0", "3", "4"]


def test_publish_bytes_does_not_overwrite_existing_file(spark, tmp_path):
    storage.publish_bytes(spark, str(tmp_path / "record"), b"first")
    with pytest.raises(FileExistsError):
        storage.publish_bytes(spark, str(tmp_path / "record"), b"second")
    assert storage.read_bytes(spark, str(tmp_path / "record")) == b"first"
    assert storage.list_names(spark, str(tmp_path)) == ["record"]
