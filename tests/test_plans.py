"""Check the physical plan properties that keep queries efficient on large tables."""

import re

import pytest

from pixelfold.operators.images import describe_files
from pixelfold.operators.inference import embed_files
from pixelfold.queries import classes, exports, features, files, images, listings
from pixelfold.sources.tables import read_table
from pixelfold.sources.tree import FileTree, read_files
from tests.support.files import write_tree
from tests.support.tables import get_executed_plan

SHUFFLE_LIMITS = [
    (files.scan_exclusions, 0),
    (files.dataset_profile, 2),
    (listings.file_inventory, 2),
    (listings.listing_changes, 1),
    (listings.approx_storage_profile, 1),
    (images.image_normalize, 0),
    (images.class_channel_stats, 1),
    (features.reconstruction_error, 0),
    (features.embedding_scores_wide, 0),
    (features.random_projection, 0),
    (exports.preview_rows, 0),
    (classes.class_typical_images, 1),
    (classes.component_class_separation, 2),
    (classes.nearest_centroid_classify, 0),
    (classes.knn_classify, 0),
]


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    SHUFFLE_LIMITS,
    ids=[query.__name__ for query, _ in SHUFFLE_LIMITS],
)
def test_plan_has_one_scan_bounded_shuffles_and_at_most_one_arrow_udf(
    spark, data_dir, query, n_shuffles
):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"\bExchange", plan)) <= n_shuffles
    assert plan.count("ArrowEvalPython") <= 1
    assert not re.search(
        "pythonUDF1|BatchEvalPython|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_decoding_scans_once_without_shuffle_or_join(spark, data_dir):
    plan = get_executed_plan(
        describe_files(read_table(spark, data_dir, "image_files")).where("decodable")
    )
    assert plan.count("FileScan") == plan.count("decode_image") == 1
    assert not re.search("Exchange|Join", plan)


def test_feature_extraction_shuffles_only_file_listing(spark, network, tmp_path):
    tree = FileTree(write_tree(tmp_path, {"a/b.jpg": b"x"}))
    plan = get_executed_plan(
        embed_files(read_files(spark, tree, partitions=5), network)
    )
    plan_nodes = re.findall(
        r"ArrowEvalPython|decode_image|MapInArrow|Exchange \S+\)|Join|FileScan \w+",
        plan,
    )
    assert plan_nodes[:3] == ["ArrowEvalPython", "decode_image", "MapInArrow"]
    assert plan_nodes[3:] == ["Exchange RoundRobinPartitioning(5)", "FileScan parquet"]


@pytest.mark.parametrize(
    "query",
    [
        files.scan_exclusions,
        files.dataset_profile,
        files.class_split_counts,
        files.rebalance_images,
    ],
)
def test_file_reports_prune_content_column(spark, data_dir, query):
    read_schemas = re.findall(
        r"ReadSchema: (\S+)", get_executed_plan(query(spark, data_dir))
    )
    assert set(read_schemas) == {"struct<path:string,length:bigint>"}


def test_run_summary_does_not_repartition_to_single_partition(
    spark, data_root, monkeypatch
):
    df_class = type(spark.range(0))
    partition_counts = []
    repartition = df_class.repartition
    monkeypatch.setattr(
        df_class,
        "repartition",
        lambda df, *args: partition_counts.append(args[0]) or repartition(df, *args),
    )
    summary = features.run_summary(spark, str(data_root / "sf0.001")).first()
    csv_df = spark.read.csv(summary.csv_location, header=True)
    assert (
        1 not in partition_counts
        and len(csv_df.inputFiles()) == 1
        and csv_df.count() == summary.n_images
    )
