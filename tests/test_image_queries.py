"""Compare image and archive queries with single-node reference implementations on the full sample tables."""

import hashlib
from collections import Counter, defaultdict
from functools import cache
from urllib.parse import unquote

import numpy as np
import pytest
from numpy.testing import assert_allclose

from pixelfold.queries import files, images, runs, streams
from pixelfold.sources.networks import OnnxNetwork
from tests.support import brute_force
from tests.support.brute_force import ReferencePCA
from tests.support.files import decode
from tests.support.tables import collect_by_key, column, read_rows, collect_rows

TRAINING = "scaled/Training/"
TEST = "scaled/Test/"


@pytest.fixture(scope="module")
def layers(data_dir) -> list[dict]:
    return brute_force.load_layers(read_rows(data_dir, "network_layers"))


@pytest.fixture(scope="module")
def pictures(data_dir) -> dict[int, np.ndarray]:
    decoded = {
        row["image_id"]: brute_force.image_struct_to_rgb(row["image"])
        for row in read_rows(data_dir, "image_pixels")
    }
    return {image_id: rgb for image_id, rgb in decoded.items() if rgb is not None}


@pytest.fixture(scope="module")
def layer_outputs(layers, pictures) -> dict[int, dict]:
    return {
        image_id: brute_force.forward(layers, rgb) for image_id, rgb in pictures.items()
    }


@pytest.fixture(scope="module")
def tree(data_dir) -> dict[str, bytes]:
    return {row["path"]: row["content"] for row in read_rows(data_dir, "image_files")}


@pytest.fixture(scope="module")
def decoded(spark, tree) -> dict[str, np.ndarray | None]:
    return {
        path: decode(spark, content)
        for path, content in tree.items()
        if brute_force.is_scanned(path, content)
    }


@pytest.fixture(scope="module")
def features_of(spark, layers):
    """Return a function that computes reference features for the decodable images in a folder of the given files."""

    @cache
    def embed(content: bytes) -> np.ndarray | None:
        pixels = decode(spark, content)
        return (
            None
            if pixels is None
            else brute_force.forward(layers, brute_force.to_rgb(pixels))["pooling"]
        )

    def compute_features(
        contents: dict[str, bytes], folder: str = TRAINING
    ) -> dict[str, np.ndarray]:
        scanned = (
            item
            for item in contents.items()
            if item[0].startswith(folder) and brute_force.is_scanned(*item)
        )
        return {
            path: embed(content)
            for path, content in scanned
            if embed(content) is not None
        }

    return compute_features


def to_matrix(vectors: dict) -> np.ndarray:
    return np.array(list(vectors.values()))


def labels_from_paths(paths) -> np.ndarray:
    return np.array([path.split("/")[-2] for path in paths])


def align_rows(result_df, expected: dict, key: str = "path") -> list[dict]:
    actual = collect_by_key(result_df, key)
    assert actual.keys() == expected.keys()
    rows = [actual[row_key] for row_key in expected]
    if "label" in result_df.columns:
        assert list(column(rows, "label")) == list(labels_from_paths(expected))
    return rows


def assert_features(result_df, expected: dict, key: str = "path") -> list[dict]:
    rows = align_rows(result_df, expected, key)
    assert_allclose(column(rows, "features"), to_matrix(expected), atol=2e-5)
    assert_allclose(
        column(rows, "feature_norm"),
        np.linalg.norm(to_matrix(expected), axis=1),
        rtol=0,
        atol=5e-5,
    )
    return rows


def assert_scores(rows: list[dict], expected: np.ndarray) -> None:
    assert_allclose(column(rows, "pca_features"), expected, atol=2e-3)
    assert_allclose(
        column(rows, "score_norm"), np.linalg.norm(expected, axis=1), atol=2e-3
    )


def test_image_resize(spark, data_dir, pictures):
    resized = {image_id: brute_force.resize(rgb) for image_id, rgb in pictures.items()}
    expected = [
        (key, *rgb.sum(axis=(0, 1)), hashlib.sha256(rgb.tobytes()).hexdigest())
        for key, rgb in resized.items()
    ]
    assert sorted(images.image_resize(spark, data_dir).collect()) == sorted(expected)


def test_image_normalize(spark, data_dir, pictures):
    for row, rgb in zip(
        align_rows(images.image_normalize(spark, data_dir), pictures, "image_id"),
        pictures.values(),
    ):
        assert_allclose(
            np.reshape(row["tensor"], (row["height"], row["width"], 3)),
            rgb / 127.5 - 1,
            atol=2e-7,
        )


def test_class_channel_stats(spark, data_dir, pictures):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "image_pixels"):
        if row["image_id"] in pictures:
            origin = row["image"]["origin"]
            groups[origin and unquote(origin.split("/")[-2])].append(
                pictures[row["image_id"]].reshape(-1, 3)
            )
    result = images.class_channel_stats(spark, data_dir).collect()
    assert len(result) == 3 * len(groups)
    for row in result:
        values = (
            np.concatenate(groups[row.label])[
                :, ["red", "green", "blue"].index(row.channel)
            ]
            / 127.5
            - 1
        )
        std = values.std(ddof=1) if len(values) > 1 else None
        assert row[2:] == pytest.approx(
            (len(groups[row.label]), len(values), values.mean(), std)
        )


@pytest.mark.parametrize(
    ("query", "layer"),
    [(images.image_embed, "pooling"), (images.inner_layer_embed, "bottleneck")],
)
def test_decoded_image_embeddings(spark, data_dir, layer_outputs, query, layer):
    assert_features(
        query(spark, data_dir),
        {key: value[layer] for key, value in layer_outputs.items()},
        "image_id",
    )


def test_network_top_classes(spark, data_dir, layer_outputs):
    expected = [
        (image_id, rank, class_no, outputs["classifier"][class_no])
        for image_id, outputs in sorted(layer_outputs.items())
        for rank, class_no in enumerate(
            np.argsort(-outputs["classifier"], kind="stable")[:5], 1
        )
    ]
    assert_allclose(
        sorted(images.network_top_classes(spark, data_dir).collect()),
        expected,
        rtol=1e-9,
    )


def test_pixels_to_scores(spark, data_dir, layer_outputs):
    matrix = np.array([outputs["pooling"] for outputs in layer_outputs.values()])
    rows = align_rows(runs.pixels_to_scores(spark, data_dir), layer_outputs, "image_id")
    assert_scores(rows, ReferencePCA(matrix).scores(matrix))


def test_image_decode(spark, data_dir, decoded):
    for row, pixels in zip(
        align_rows(images.image_decode(spark, data_dir), decoded), decoded.values()
    ):
        expected = [False] + [None] * 7
        if pixels is not None:
            rgb = brute_force.to_rgb(pixels)
            top_left = rgb[: -(-rgb.shape[0] // 2), : -(-rgb.shape[1] // 2)]
            expected = [True, *pixels.shape, *rgb.mean(axis=(0, 1)), top_left.mean()]
        assert list(row.values())[1:] == pytest.approx(expected)


def test_image_validation(spark, data_dir, tree, decoded):
    def get_problem(path: str) -> str | None:
        if decoded[path] is None:
            return (
                "damaged"
                if tree[path].startswith((b"\xff\xd8\xff", b"\x89PNG", b"BM"))
                else "not_image"
            )
        return {1: "grey", 4: "alpha"}.get(decoded[path].shape[2])

    expected = {
        path: get_problem(path)
        for path in decoded
        if path.startswith(TRAINING) and get_problem(path)
    }
    assert list(
        column(
            align_rows(images.image_validation(spark, data_dir), expected), "problem"
        )
    ) == [*expected.values()]


def test_image_size_profile(spark, data_dir, tree, decoded):
    groups = defaultdict(list)
    for path, pixels in decoded.items():
        if pixels is not None:
            groups[path.split("/")[0], pixels.shape[:2]].append(len(tree[path]))
    expected = [
        (
            dataset,
            *dims,
            len(file_sizes),
            sum(file_sizes),
            max(dims) / min(dims),
            max(dims) > 224,
        )
        for (dataset, dims), file_sizes in groups.items()
    ]
    assert sorted(images.image_size_profile(spark, data_dir).collect()) == sorted(
        expected
    )


def test_rebalance_images(spark, data_dir, tree, decoded):
    file_sizes = [len(tree[path]) for path in decoded if path.startswith(TRAINING)]
    result = collect_rows(files.rebalance_images(spark, data_dir))
    assert sorted(column(result, "partition_no")) == list(range(48))
    assert (column(result, "n_images").sum(), column(result, "total_bytes").sum()) == (
        len(file_sizes),
        sum(file_sizes),
    )
    assert np.ptp(column(result, "n_images")) <= 1


def test_extract_features(spark, data_dir, tree, features_of):
    assert_features(runs.extract_features(spark, data_dir), features_of(tree))


def test_images_to_exports(spark, data_dir, tree, features_of):
    rows = align_rows(runs.images_to_exports(spark, data_dir), features_of(tree))
    pca = ReferencePCA(to_matrix(features_of(tree)))
    assert_scores(rows, pca.scores(pca.matrix))
    assert_allclose(
        column(rows, "explained_variance_pct"), pca.explained_pct(), rtol=1e-6
    )


def test_resume_interrupted_run(spark, data_dir, tree, features_of):
    rows = align_rows(runs.resume_interrupted_run(spark, data_dir), features_of(tree))
    pca = ReferencePCA(to_matrix(features_of(tree)))
    assert_allclose(
        column(rows, "score_norm"),
        np.linalg.norm(pca.scores(pca.matrix), axis=1),
        atol=2e-3,
    )
    assert set(column(rows, "attempt")) == {1, 2}


def test_score_test_images(spark, data_dir, tree, features_of):
    test = features_of(tree, TEST)
    expected = ReferencePCA(to_matrix(features_of(tree))).scores(to_matrix(test))
    assert_scores(align_rows(runs.score_test_images(spark, data_dir), test), expected)


def test_classify_test_images_meets_nearest_centroid_baseline(
    spark, data_dir, tree, features_of
):
    training = features_of(tree)
    test = features_of(tree, TEST)
    pca = ReferencePCA(to_matrix(training))
    baseline = brute_force.predict_nearest_centroid(
        pca.scores(pca.matrix), labels_from_paths(training), pca.scores(to_matrix(test))
    )
    predicted = column(
        align_rows(runs.classify_test_images(spark, data_dir), test), "predicted"
    )
    assert set(predicted) <= set(labels_from_paths(training))
    assert (predicted == labels_from_paths(test)).mean() >= (
        baseline == labels_from_paths(test)
    ).mean()


def test_merge_changed_features(spark, data_dir, tree, features_of):
    existing = {row["path"]: row for row in read_rows(data_dir, "image_files")}
    changed = {
        path: upload["content"]
        for path, upload in brute_force.get_latest_uploads(
            read_rows(data_dir, "image_uploads")
        ).items()
        if path not in existing
        or len(upload["content"]) != existing[path]["length"]
        or upload["modification_time"] > existing[path]["modification_time"]
    }
    before = features_of(tree)
    after = features_of(tree | changed)
    actions = [
        "inserted" if path not in before else "updated" if path in changed else "kept"
        for path in after
    ]
    assert (
        list(
            column(
                assert_features(runs.merge_changed_features(spark, data_dir), after),
                "action",
            )
        )
        == actions
    )


def test_stream_extract_features(spark, data_dir, features_of):
    latest_uploads = brute_force.get_latest_uploads(
        read_rows(data_dir, "image_uploads")
    )
    expected = features_of(
        {path: upload["content"] for path, upload in latest_uploads.items()}
    )
    rows = assert_features(streams.stream_extract_features(spark, data_dir), expected)
    assert list(column(rows, "upload_id")) == [
        latest_uploads[path]["upload_id"] for path in expected
    ]


@pytest.fixture(scope="module")
def model_features(data_dir, decoded):
    """Return a function that computes features for a folder's images with a named model from `network_files`."""
    models = {row["model_name"]: row for row in read_rows(data_dir, "network_files")}
    get_resized = cache(
        lambda path: brute_force.resize(brute_force.to_rgb(decoded[path]))
    )

    def compute_features(name: str, folder: str) -> dict[str, np.ndarray]:
        model = models[name]
        network = OnnxNetwork(models[name]["content"])
        paths = (
            path
            for path, pixels in decoded.items()
            if path.startswith(folder) and pixels is not None
        )
        tensors = {
            path: (get_resized(path) - np.array(model["channel_mean"]))
            / model["channel_std"]
            for path in paths
        }
        return {
            path: np.float64(network(np.float32([tensor]))).ravel()
            for path, tensor in tensors.items()
        }

    return compute_features


def test_pretrained_network_features(spark, data_dir, model_features):
    expected = model_features("sprig", TRAINING)
    actual = column(
        align_rows(runs.pretrained_network_features(spark, data_dir), expected),
        "features",
    )
    assert actual.shape[1] == 1280
    assert_allclose(actual, to_matrix(expected), atol=1e-4)


def test_compare_networks(spark, data_dir, model_features):
    rows = collect_by_key(runs.compare_networks(spark, data_dir), "model_name")
    assert list(rows.pop("windfall").values()) == ["windfall", False, *[None] * 6]
    assert {name: row["n_features"] for name, row in rows.items()} == {
        "sprig": 1280,
        "thicket": 576,
        "tendril": 192,
    }
    for name, row in rows.items():
        training = model_features(name, TRAINING)
        test = model_features(name, TEST)
        pca, labels = ReferencePCA(to_matrix(training)), labels_from_paths(training)
        centroids = np.array(
            [
                pca.scores(pca.matrix[labels == label], 50).mean(axis=0)
                for label in np.unique(labels)
            ]
        )
        predicted = np.unique(labels)[
            brute_force.pairwise_distances(
                pca.scores(to_matrix(test), 50), centroids
            ).argmin(axis=1)
        ]
        mean_norm = np.linalg.norm(pca.matrix, axis=1).mean()
        n_correct = (predicted == labels_from_paths(test)).sum()
        expected = [
            len(training),
            len(test),
            mean_norm,
            pca.explained_pct(50),
            n_correct,
        ]
        assert list(row.values())[3:] == pytest.approx(expected, rel=1e-4)


def test_archive_audit(spark, data_dir):
    expected = []
    for archive in read_rows(data_dir, "dataset_archives"):
        members = brute_force.audit_members(archive["content"])
        counts = [None] * 6
        if members is not None:
            status_counts = Counter(status for _, status, _ in members)
            ordered_counts = (
                status_counts[name] for name in ("unsafe", "outside", "damaged", "good")
            )
            counts = [
                len(members),
                *ordered_counts,
                sum(len(data) for _, _, data in members),
            ]
        expected.append((archive["path"], members is not None, *counts))
    assert sorted(files.archive_audit(spark, data_dir).collect()) == sorted(expected)


@pytest.mark.parametrize("query", [files.archive_ingest, streams.stream_archive_ingest])
def test_archive_ingest(spark, data_dir, query):
    staged = brute_force.unpack_archives(read_rows(data_dir, "dataset_archives"))
    expected = [
        (path, name, len(data), hashlib.sha256(data).hexdigest())
        for path, (name, data) in staged.items()
    ]
    assert sorted(query(spark, data_dir).collect()) == sorted(expected)


def test_archives_to_exports(spark, data_dir, features_of):
    staged = {
        path: data
        for path, (_, data) in brute_force.unpack_archives(
            read_rows(data_dir, "dataset_archives")
        ).items()
    }
    scanned = [
        path
        for path in staged
        if path.startswith(TRAINING) and brute_force.is_scanned(path, staged[path])
    ]
    features = to_matrix(features_of(staged))
    counts = (
        len(staged),
        len(scanned),
        len(scanned) - len(features),
        len(features),
        len(set(labels_from_paths(scanned))),
    )
    (summary,) = runs.archives_to_exports(spark, data_dir).collect()
    assert tuple(summary) == pytest.approx(
        (*counts, 1280, 50, ReferencePCA(features).explained_pct())
    )
