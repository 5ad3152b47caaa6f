import pickle

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose, assert_array_equal

from pixelfold import runtime
from pixelfold.functions.pixels import Normalization, stretch
from pixelfold.operators import images, inference
from pixelfold.sources.networks import (
    LayerNetwork,
    OnnxNetwork,
    load_network,
    output_width,
)
from tests.support import brute_force
from tests.support.files import random_image
from tests.support.networks import (
    expected_features,
    layer_rows,
    mean_colour_model,
    tiny_network,
)
from tests.support.tables import (
    collect_by_key,
    make_df,
    get_executed_plan,
    write_tables,
)

INVALID_IMAGES = [
    None,
    ("failed", -1, -1, -1, -1, b""),
    ("short", 2, 2, 3, 16, bytes(11)),
    ("long", 2, 2, 3, 16, bytes(13)),
    ("no data", 2, 2, 3, 16, None),
    ("no height", None, 2, 3, 16, bytes(12)),
    ("two channels", 2, 2, 2, 8, bytes(8)),
    ("negative", -2, -2, 3, 16, bytes(12)),
    ("overflow", 2**31 - 1, 2**31 - 1, 4, 24, bytes(4)),
]
IMAGES = {
    0: random_image(0),
    1: random_image(1, channels=1),
    2: random_image(2, 300, 2, 4),
    3: random_image(3, 1, 1),
    4: random_image(0),
}


def image_struct(pixels: np.ndarray, origin: str | None = None) -> tuple:
    channel_order = {1: [0], 3: [2, 1, 0], 4: [2, 1, 0, 3]}[pixels.shape[2]]
    return origin, *pixels.shape, None, pixels[:, :, channel_order].tobytes()


@pytest.fixture(scope="module")
def table(spark):
    return make_df(
        spark,
        "image_pixels",
        list(enumerate([*map(image_struct, IMAGES.values()), *INVALID_IMAGES])),
    )


@settings(deadline=None, max_examples=40, database=None, derandomize=True)
@example(1, 1, 224, 224)
@example(224, 224, 224, 224)
@example(3, 20_000, 2, 30)
@given(
    st.integers(1, 500), st.integers(1, 500), st.integers(1, 230), st.integers(1, 230)
)
def test_resize_matches_integer_arithmetic_reference(
    height, width, new_height, new_width
):
    pixels = random_image(height, height, width)
    assert_array_equal(
        stretch(pixels, (new_height, new_width)),
        brute_force.resize(pixels, new_height, new_width),
    )


@pytest.mark.parametrize("shape", [(1, 1), (5, 333), (700, 450)])
def test_resize_preserves_solid_colour(shape):
    assert (
        stretch(np.full((*shape, 3), [0, 131, 255], np.uint8)) == [0, 131, 255]
    ).all()


def test_resize_then_normalize_matches_reference_and_drops_invalid_images(table):
    tensors = collect_by_key(
        images.normalize_images(images.resize_images(table, (12, 20))), "image_id"
    )
    assert tensors.keys() == IMAGES.keys()
    for image_id, pixels in IMAGES.items():
        expected = brute_force.resize(brute_force.to_rgb(pixels), 12, 20) / 127.5 - 1
        assert_allclose(tensors[image_id]["tensor"], expected.ravel(), atol=2e-7)


def test_channel_statistics_strictly_url_decodes_labels_once(spark):
    labels = {
        "file:///a%20b+c/1.jpg": "a b+c",
        "x/50%2520off/1.jpg": "50%20off",
        "x/a%2Fb/1.jpg": "a/b",
        "x/p%C3%AAche/1.jpg": "pêche",
        "x/%ef%bf%bd/1.jpg": "\N{REPLACEMENT CHARACTER}",
        "/1.jpg": "",
    }
    unlabelled = [None, "no slash.jpg", "x/%C3/1.jpg", "x/100%/1.jpg", "x/%-0/1.jpg"]
    pixel = np.array([[[255, 0, 51]]], np.uint8)
    df = make_df(
        spark,
        "image_pixels",
        list(
            enumerate(image_struct(pixel, origin) for origin in [*labels, *unlabelled])
        ),
    )
    red_stats_df = (
        images.channel_statistics(df).where("channel = 'red'").drop("channel")
    )
    assert set(red_stats_df.collect()) == {
        (label, 1, 1, 1.0, None) for label in labels.values()
    } | {(None, 5, 5, 1.0, 0.0)}


def test_features_do_not_depend_on_batching_or_partitioning(table, network):
    first, *others = (
        collect_by_key(
            inference.embed_images(
                table.repartition(n_partitions), network, batch_size
            ),
            "image_id",
        )
        for batch_size, n_partitions in [(1, 2), (3, 1), (32, 5)]
    )
    assert all(other == first for other in others)
    assert first.keys() == IMAGES.keys()
    assert first[0]["features"] == first[4]["features"]
    for image_id, pixels in IMAGES.items():
        assert_allclose(
            first[image_id]["features"], expected_features(pixels), rtol=1e-4, atol=1e-5
        )


def test_inference_evaluates_udf_once_without_shuffle(table, network):
    plan = get_executed_plan(
        inference.embed_images(table, network)
        .where("features[0] > 0")
        .selectExpr("features[1]", "*")
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_top_classes_breaks_ties_by_class_number(spark, table):
    tied_layer_rows = [
        ("classifier", 30, "dense", 1, 6, 8, "softmax", [0.0] * 48, [0.0] * 7 + [1.0]),
        *layer_rows()[1:],
    ]
    ranked_df = inference.top_classes(
        table,
        LayerNetwork.from_table(make_df(spark, "network_layers", tied_layer_rows)),
    )
    assert [
        row.class_no
        for row in ranked_df.where("image_id = 0").orderBy("rank").collect()
    ] == [7, 0, 1, 2, 3]


def test_layer_network_is_truncated_at_requested_layer(spark, tmp_path):
    location = (
        write_tables(tmp_path, network_layers=layer_rows()) + "/network_layers.parquet"
    )
    assert (
        str(load_network(spark, location))
        == "network with 6 outputs and 2 weight arrays"
    )
    assert output_width(load_network(spark, location, "stem")) == 56 * 56 * 6
    with pytest.raises(
        ValueError,
        match="unknown layer 'neck'; the network has stem, pooling, classifier",
    ):
        load_network(spark, location, "neck")


def test_rejects_network_exceeding_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1000)
    with pytest.raises(ValueError, match="at most 1,000"):
        tiny_network(spark)


@pytest.mark.parametrize(
    ("shape", "axes"),
    [
        ((None, 224, 224, 3), (1, 2)),
        ((None, 3, 224, 224), (2, 3)),
        ((1, 3, 224, 224), (2, 3)),
    ],
)
def test_onnx_model_is_truncated_at_intermediate_tensor(
    spark, table, tmp_path, shape, axes
):
    (tmp_path / "model.onnx").write_bytes(mean_colour_model(shape, axes))
    model = load_network(spark, str(tmp_path / "model.onnx"), "pooled")
    features = collect_by_key(
        inference.embed_images(table.coalesce(1), model), "image_id"
    )
    for image_id, pixels in IMAGES.items():
        expected = (brute_force.resize(brute_force.to_rgb(pixels)) / 127.5 - 1).mean(
            axis=(0, 1)
        )
        assert_allclose(features[image_id]["features"], expected, atol=1e-3)


def test_onnx_classifier_returns_pooled_features_by_default():
    model = OnnxNetwork(mean_colour_model((None, 224, 224, 3), (1, 2)))
    batch = np.full((1, 224, 224, 3), [1, 0, -1], np.float32)
    assert_allclose(model(batch).ravel(), [1, 0, -1])
    assert_array_equal(pickle.loads(pickle.dumps(model))(batch), model(batch))


@pytest.mark.parametrize(
    ("model", "reason"),
    [
        (
            OnnxNetwork(mean_colour_model((None, 224, 224, 3), (1, 2)), "neck"),
            "unknown layer 'neck'",
        ),
        (
            OnnxNetwork(mean_colour_model((None, 224, 224, 3), (1, 2), gate=True)),
            "does not end in a global pooling",
        ),
        (
            OnnxNetwork(mean_colour_model((None, 224, 224, 3), (1,))),
            "does not end in a global pooling",
        ),
        (OnnxNetwork(mean_colour_model((None, 96, 96, 3), (1, 2))), "the model takes"),
        (
            OnnxNetwork(mean_colour_model((None, 224, 224, 3), (1, 2))[:-9]),
            "no usable ONNX model",
        ),
    ],
)
def test_rejects_model_unusable_for_feature_extraction(model, reason):
    with pytest.raises(ValueError, match=reason):
        output_width(model)


def test_inference_applies_model_specific_normalization(table):
    content = mean_colour_model((None, 3, 224, 224), (2, 3))
    mean = (120, 110, 100)
    std = (50, 60, 70)
    model = OnnxNetwork(content, normalization=Normalization(mean, std))
    assert model.fingerprint != OnnxNetwork(content).fingerprint
    for image_id, row in collect_by_key(
        inference.embed_images(table, model), "image_id"
    ).items():
        mean_colour = brute_force.resize(brute_force.to_rgb(IMAGES[image_id])).mean(
            axis=(0, 1)
        )
        assert_allclose(row["features"], (mean_colour - mean) / std, atol=2e-3)
