"""End-to-end tests of job outputs and failure recovery on small file trees. The invalid files are synthetic."""

import os
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from pixelfold import cli, runtime
from pixelfold.plans import comparison, extraction, reduction, sync, whole_run
from pixelfold.plans.extraction import extract_features
from pixelfold.plans.outputs import Outputs
from pixelfold.plans.resumable import ResumableExtraction
from pixelfold.sources.model_files import load_model
from pixelfold.sources.tree import FileTree, fetch_files, write_files
from tests.support.brute_force import ReferencePCA
from tests.support.files import archive, random_image, encode_png, read_tree, write_tree
from tests.support.networks import (
    expected_features,
    layer_rows,
    mean_colour_model,
    tiny_network,
)
from tests.support.tables import at, collect_by_key, file_rows, make_df, write_tables

IMAGES = {
    f"Training/class {seed % 3}/{seed}.jpg": random_image(seed) for seed in range(12)
}
VALID_PNG = encode_png(random_image(0))
BAD_FILES = {
    "Training/bad/page.jpg": b"<html>",
    "Training/bad/cut.jpg": VALID_PNG[:-12],
    "Training/bad/scrambled.jpg": VALID_PNG[:41] + bytes(30) + VALID_PNG[71:],
}
EXPECTED_PROBLEMS = dict(zip(BAD_FILES, ["not_image", "damaged", "damaged"]))
FILES = (
    {path: encode_png(pixels) for path, pixels in IMAGES.items()}
    | BAD_FILES
    | {"Test/class 0/0.jpg": VALID_PNG}
)


@pytest.fixture
def tree(spark, tmp_path) -> FileTree:
    write_files(
        make_df(spark, "image_files", file_rows(FILES, hours=5)), str(tmp_path / "tree")
    )
    return FileTree(str(tmp_path / "tree"), "Training")


@pytest.fixture
def outputs(tmp_path) -> Outputs:
    return Outputs(str(tmp_path / "out [1]"))


def read_rows_by_path(location: str) -> dict[str, dict]:
    return {row["path"]: row for row in pq.read_table(location).to_pylist()}


def assert_features(rows: dict[str, dict], images: dict[str, np.ndarray]) -> None:
    assert rows.keys() == images.keys()
    for path, pixels in images.items():
        assert_allclose(
            rows[path]["features"], expected_features(pixels), rtol=1e-4, atol=1e-5
        )


@pytest.mark.parametrize("options", [{"partitions": 5, "cache": True}, {"n_slices": 3}])
def test_run_writes_consistent_outputs_and_quarantines_bad_files(
    spark, tree, outputs, network, options, caplog
):
    with caplog.at_level("INFO", "pixelfold"):
        result = whole_run.run(
            spark, tree, outputs.root, network, n_components=4, **options
        )
    for message in (
        "2 weight arrays",
        "extracted 12 images of 4 classes",
        "4 components explain",
        "sample rows",
    ):
        assert message in caplog.text
    features = read_rows_by_path(outputs.features)
    reduced = read_rows_by_path(outputs.reduced)
    assert_features(features, IMAGES)
    pca = ReferencePCA(np.array([features[path]["features"] for path in IMAGES]))
    assert_allclose(
        [reduced[path]["pca_features"] for path in IMAGES],
        pca.scores(pca.matrix, 4),
        atol=1e-6,
    )
    (csv_path,) = Path(outputs.csv).glob("*.csv")
    assert csv_path.read_text().startswith("label,f_0,f_1,f_2,f_3\n")
    assert len(csv_path.read_text().splitlines()) == 1 + len(IMAGES)
    assert {
        path: row["problem"]
        for path, row in read_rows_by_path(outputs.quarantine("images")).items()
    } == EXPECTED_PROBLEMS
    assert result.summary().first()[:7] == pytest.approx(
        (15, 3, 12, 4, 6, 4, pca.explained_pct(4))
    )
    for table_path in (outputs.features, outputs.reduced):
        assert (
            pq.ParquetFile(next(Path(table_path).glob("*.parquet")))
            .schema.column(2)
            .path.endswith(".bag.array")
        )


@pytest.mark.parametrize("cache", [True, False])
def test_run_respects_cache_flag_writes_sample_and_cleans_up(
    spark, tree, outputs, network, monkeypatch, cache
):
    def check_cache_and_reduce(features_df, *args):
        assert features_df.storageLevel.useMemory == cache
        return reduction.reduce_features(features_df, *args)

    # Use an isolated directory because other sessions may be writing to the configured one.
    (shared_dir := Path(tree.root).with_name("shared")).mkdir()
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(shared_dir))
    monkeypatch.setattr(whole_run, "reduce_features", check_cache_and_reduce)
    result = whole_run.run(
        spark, tree, outputs.root, network, n_components=2, cache=cache
    )
    assert not result.extraction.features.storageLevel.useMemory and not any(
        map(Path.is_dir, shared_dir.iterdir())
    )
    assert Path(outputs.sample).read_text().count("Training/class") == 5


@pytest.mark.parametrize("folder", ["Test", "Training/bad"])
def test_run_raises_with_fewer_than_two_images(spark, tree, outputs, network, folder):
    with pytest.raises(ValueError, match="at least two"):
        whole_run.run(
            spark, FileTree(tree.root, folder), outputs.root, network, n_components=2
        )


def test_empty_input_produces_empty_feature_table(spark, tree, outputs, network):
    result = extract_features(
        spark, FileTree(tree.root, pattern="*.none"), outputs, network
    )
    assert (result.n_scanned, result.n_images, result.features.count()) == (0, 0, 0)


def test_restart_extracts_only_missing_or_changed_files(spark, tree, outputs, network):
    def make_job(model=network) -> ResumableExtraction:
        return ResumableExtraction(spark, tree, outputs, model, n_slices=3)

    def read_attempts() -> dict[str, int]:
        return {
            path: row["attempt"]
            for path, row in collect_by_key(make_job().progress.read()).items()
        }

    first_slice = collect_by_key(next(make_job().steps())).keys()
    assert len(first_slice) == 5
    write_tree(
        Path(make_job().progress.location),
        {"parts/half-written/part-0.parquet": b"PAR1"},
    )
    assert_features(collect_by_key(make_job().finish().features), IMAGES)
    expected_attempts = {
        path: 1 if path in first_slice else 2 for path in IMAGES | BAD_FILES
    }
    assert read_attempts() == expected_attempts
    assert list(make_job().steps()) == []

    changed = {
        "Training/class 0/0.jpg": random_image(100),
        "Training/class 0/new.jpg": random_image(101),
    }
    write_tree(
        Path(tree.root), {path: encode_png(pixels) for path, pixels in changed.items()}
    )
    (Path(tree.root) / "Training/class 1/1.jpg").unlink()
    current_images = {
        path: pixels
        for path, pixels in (IMAGES | changed).items()
        if path != "Training/class 1/1.jpg"
    }
    assert_features(collect_by_key(make_job().finish().features), current_images)
    assert read_attempts() == expected_attempts | dict.fromkeys(changed, 3)

    assert (
        make_job(tiny_network(spark, seed=1).without_classifier())
        .progress.read()
        .isEmpty()
    )


def test_merge_upserts_deletes_and_recovers_from_interruption(
    spark, tree, outputs, network, tmp_path, monkeypatch
):
    rows = [
        (1, "Training/class 0/0.jpg", at(6), at(9), VALID_PNG),
        (2, "Training/class 1/1.jpg", at(6), at(9), b""),
        (3, "Training/class 2/2.jpg", at(1), at(9), b"<html>"),
        (4, "Training/class 0/3.jpg", at(5), at(9), FILES["Training/class 0/3.jpg"]),
        (5, "Training/bad/cut.jpg", at(6), at(9), VALID_PNG),
        (6, "Training/new/1.jpg", at(6), at(9), encode_png(random_image(50))),
        (7, "Training/new/1.jpg", at(7), at(9), None),
        (8, "Training/new/_hidden.jpg", at(6), at(9), VALID_PNG),
        (9, "Training/../../escape.jpg", at(6), at(9), VALID_PNG),
    ]
    uploads_df = make_df(spark, "image_uploads", rows + rows)
    table = sync.feature_table(spark, str(tmp_path / "features"))
    table.upsert(extract_features(spark, tree, outputs, network).features)
    expected = IMAGES | {
        "Training/bad/cut.jpg": random_image(0),
        "Training/new/1.jpg": random_image(50),
    }
    del expected["Training/class 1/1.jpg"], expected["Training/class 2/2.jpg"]

    def raise_interrupted(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("pixelfold.storage.publish_bytes", raise_interrupted)
        sync.sync_tree_and_features(tree, table, uploads_df, network, outputs)
    assert_features(collect_by_key(table.read()), IMAGES)

    merged = collect_by_key(
        sync.sync_tree_and_features(tree, table, uploads_df, network, outputs)
    )
    assert_features(merged, expected)
    assert {
        path: row["action"] for path, row in merged.items() if row["action"] != "kept"
    } == {
        "Training/class 0/0.jpg": "updated",
        "Training/bad/cut.jpg": "inserted",
        "Training/new/1.jpg": "inserted",
    }
    assert read_tree(Path(tree.root)) == FILES | {
        row[1]: row[4] for row in rows if row[0] not in (7, 9)
    }
    quarantine = sync.changed_image_quarantine(spark, outputs)
    assert collect_by_key(quarantine.read()).keys() == {
        "Training/class 1/1.jpg",
        "Training/class 2/2.jpg",
    }
    assert {
        row["upload_id"]: row["reason"]
        for row in read_rows_by_path(outputs.quarantine("uploads")).values()
    } == {
        7: "failed",
        9: "bad_name",
    }

    version = table.version
    rerun_df = sync.sync_tree_and_features(tree, table, uploads_df, network, outputs)
    assert {row.action for row in rerun_df.collect()} == {"kept"}
    assert table.version == version
    assert quarantine.read().count() == 2

    # Simulate an object store, where mtime is the write time and is later than that of the same-size corrected file.
    os.utime(Path(tree.root) / "Training/class 0/0.jpg")
    corrected = [
        (10, "Training/class 1/1.jpg", at(8), at(9), VALID_PNG),
        (11, "Training/class 0/0.jpg", at(8), at(9), VALID_PNG),
    ]
    merged = collect_by_key(
        sync.sync_tree_and_features(
            tree, table, make_df(spark, "image_uploads", corrected), network, outputs
        )
    )
    assert [merged[row[1]]["action"] for row in corrected] == ["inserted", "updated"]
    assert collect_by_key(quarantine.read()).keys() == {"Training/class 2/2.jpg"}


def test_sync_is_idempotent(spark, tmp_path):
    target = sync.file_table(spark, str(tmp_path / "files"))
    target.upsert(make_df(spark, "image_files", file_rows({"a": b"old", "b": b"old"})))
    uploads_df = make_df(
        spark,
        "image_uploads",
        [(1, "a", at(1), at(1), b"new"), (2, "c", at(1), at(1), b"")],
    )
    for expected_actions in (
        ["replaced", "kept", "added"],
        ["skipped", "kept", "skipped"],
    ):
        synced_df = sync.sync_table(target, uploads_df, str(tmp_path / "quarantine"))
        assert [
            row.action for row in synced_df.orderBy("path").collect()
        ] == expected_actions
    assert target.version == 2


def test_incremental_pca_matches_full_fit(spark, tmp_path):
    matrix = (
        np.random.default_rng(0).gamma(2, size=(40, 6)).astype(np.float32).astype(float)
    )
    initial_df, *update_dfs = (
        make_df(
            spark,
            "image_features",
            [("", None, row) for row in [*batch.tolist(), None]],
        )
        for batch in np.split(matrix, [3, 4, 4, 25])
    )
    reduction.fit_updatable(initial_df, 6, str(tmp_path / "0.npz"), n_components=4)
    for step, batch_df in enumerate(update_dfs):
        reduction.update_model(
            batch_df, str(tmp_path / f"{step}.npz"), str(tmp_path / f"{step + 1}.npz")
        )
    reducer = load_model(
        spark, reduction.UpdatableModel, str(tmp_path / "4.npz")
    ).reducer
    assert_allclose(
        reducer.project(matrix), ReferencePCA(matrix).scores(matrix, 4), atol=1e-9
    )


def test_cli_end_to_end_from_archive_to_predictions(spark, tmp_path, capsys):
    colours = {"red": [220, 30, 30], "green": [30, 220, 30], "blue": [30, 30, 220]}
    members = [
        (
            f"fruit/{split}/{label}/{seed}.jpg",
            encode_png((colour + random_image(seed) // 8).astype(np.uint8)),
        )
        for label, colour in colours.items()
        for seed, split in enumerate(["Training"] * 4 + ["Test"])
    ]
    write_tree(
        tmp_path,
        {
            "all.zip": archive(members),
            "model.onnx": mean_colour_model((None, 3, 224, 224), (2, 3)),
        },
    )
    write_tables(tmp_path, network_layers=layer_rows())

    def run_cli(command: str) -> str:
        network_arg = f"--network {tmp_path}/model.onnx"
        command_line = command.replace("NETWORK", network_arg).replace(
            "SPLIT ", "--root @/tree --folder fruit/"
        )
        cli.main(command_line.replace("@", str(tmp_path)).split())
        return capsys.readouterr().out.replace(" ", "")

    assert "|true|15|0|0|0|15|" in run_cli("audit --archives @/all.zip --keep fruit")
    deploy_cmd = "deploy --archives @/all.zip --keep fruit SPLIT Training NETWORK --output @/run --components 2"
    assert "|12|0|12|3|3|2|" in run_cli(deploy_cmd)
    assert "|15|" in run_cli("count --roots @/tree")
    assert "|12|12|3|3|1|" in run_cli(
        "reduce --features @/run/Results --width 3 --components 1 --output @/again"
    )
    assert "3rows" in run_cli(
        "score SPLIT Test NETWORK --model @/run/Models/reducer.npz --output @/scores"
    )
    run_cli("train SPLIT Training NETWORK --output @/train --components 2")
    recognize_cmd = (
        "recognize SPLIT Test --model @/train/Models/recognizer.npz --output @/test"
    )
    assert "accuracy1.0" in run_cli(f"{recognize_cmd} NETWORK")
    compare_cmd = "compare SPLIT Training --test-folder fruit/Test --networks @/model.onnx --output @/compared"
    assert "model.onnx|true|3|12|3|" in run_cli(compare_cmd)
    with pytest.raises(ValueError, match="another network"):
        run_cli(f"{recognize_cmd} --network @/network_layers.parquet")


def test_cli_runs_named_query_and_saves_result(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path / "data", image_features=[("a.jpg", "plum", [1, 2, 3, 4, 5, 6])]
    )
    cli.main(
        [
            "query",
            "--name",
            "exports.feature_table_roundtrip",
            "--data",
            input_dir,
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    assert "[1.0, 2.0, 3.0, 4.0]" in capsys.readouterr().out
    assert read_rows_by_path(str(tmp_path / "saved"))["a.jpg"]["features"] == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_compare_networks_shares_file_scans_and_writes_features_per_model(
    spark, tree, outputs, monkeypatch
):
    networks = {
        f"seed {seed}": tiny_network(spark, seed).without_classifier()
        for seed in range(3)
    }
    networks["seed 1"] = replace(networks["seed 1"], input_size=(32, 48))
    fetch_calls = []
    loaders = {name: (lambda model=model: model) for name, model in networks.items()}
    monkeypatch.setattr(comparison, "MODELS_PER_PASS", 2)
    monkeypatch.setattr(
        extraction,
        "fetch_files",
        lambda *args: fetch_calls.append(args) or fetch_files(*args),
    )
    comparison_df = comparison.compare_networks(
        spark, tree, FileTree(tree.root, "Test"), loaders, outputs.root
    )
    rows = collect_by_key(comparison_df, "model_name")
    assert (
        len(fetch_calls) == 4
        and [(rows[name]["n_training"], rows[name]["n_test"]) for name in loaders]
        == [(12, 1)] * 3
    )
    assert_features(
        read_rows_by_path(Outputs(rows["seed 0"]["location"]).features), IMAGES
    )
    extract_features(spark, tree, outputs, networks["seed 1"])
    assert read_rows_by_path(
        Outputs(rows["seed 1"]["location"]).features
    ) == read_rows_by_path(outputs.features)
