"""Extract features from a directory tree of images and write them to a feature table."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.operators import dataset
from pixelfold.operators.images import find_invalid_files
from pixelfold.operators.inference import embed_files, embed_files_per_network
from pixelfold.plans.outputs import Outputs
from pixelfold.reports import log_info
from pixelfold.sources.images import raise_on_invalid_files
from pixelfold.sources.networks import Network
from pixelfold.sources.tables import observe_row_count, scratch_tables, write_parquet
from pixelfold.sources.tree import FileTree, fetch_files


@dataclass(frozen=True)
class Extraction:
    """A saved feature table and its run metrics. ``n_labels`` counts the labels of all scanned files."""

    features: DataFrame
    n_scanned: int
    n_images: int
    n_labels: int
    seconds: float

    @property
    def n_rejected(self) -> int:
        return self.n_scanned - self.n_images

    def __str__(self) -> str:
        return (
            f"extracted {self.n_images:,} images of {self.n_labels:,} classes in {self.seconds:.1f} s; "
            f"{self.n_rejected:,} files quarantined"
        )


def extract_features(
    spark: SparkSession,
    tree: FileTree,
    outputs: Outputs,
    network: Network,
    partitions: int | None = None,
) -> Extraction:
    """Write the path, label and features of every image in the tree, and quarantine files that fail to decode.

    The tree is listed on the executors and only the paths are shuffled, into ``partitions`` partitions or a number
    derived from the file sizes. Each file is then read, validated, decoded and embedded in one stage, so it is opened
    once and losing an executor only reruns its active tasks.
    """
    start_time = time.monotonic()
    with scratch_tables(spark, "extraction") as store:
        files_df = fetch_files(tree.listing(spark, store), tree.root, partitions)
        return publish_features(
            store(embed_files(files_df, network)), outputs, start_time
        )


def extract_features_per_network(
    spark: SparkSession,
    tree: FileTree,
    outputs: Sequence[Outputs],
    networks: Sequence[Network],
) -> list[Extraction]:
    """Write the same outputs as :func:`extract_features` for each network, in a single pass over the files."""
    start_time = time.monotonic()
    with scratch_tables(spark, "extraction") as store:
        embeddings_df = store(
            embed_files_per_network(
                fetch_files(tree.listing(spark, store), tree.root), networks
            )
        )
        return [
            publish_features(
                embeddings_df.withColumn("features", F.col("features")[name]),
                network_outputs,
                start_time,
            )
            for name, network_outputs in zip(
                embeddings_df.schema["features"].dataType.names, outputs, strict=True
            )
        ]


def publish_features(
    embeddings_df: DataFrame, outputs: Outputs, start_time: float
) -> Extraction:
    """Split materialised results into feature and quarantine tables, and log run metrics since ``start_time``."""
    n_scanned, n_labels = dataset.profile(embeddings_df).first()
    is_valid = F.col("problem").isNull()
    write_parquet(
        embeddings_df.where(~is_valid).select("path", "label", "problem"),
        outputs.quarantine("images"),
    )
    features_df, observation = observe_row_count(
        embeddings_df.where(is_valid).select("path", "label", "features")
    )
    features_df = write_parquet(features_df, outputs.features, legacy=True)
    extraction = Extraction(
        features_df,
        n_scanned,
        observation.get["n_rows"],
        n_labels,
        time.monotonic() - start_time,
    )
    log_info(extraction)
    return extraction


def validate_images(
    files_df: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Quarantine files that are not complete three-channel images, along with their errors.

    If ``strict`` is set and any file is invalid, raise after writing the quarantine table.
    """
    invalid_df = write_parquet(find_invalid_files(files_df), quarantine_path)
    if strict:
        raise_on_invalid_files(invalid_df)
    return invalid_df
