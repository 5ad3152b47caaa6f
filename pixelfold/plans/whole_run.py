"""End-to-end pipeline from a labelled image tree, or its archives, to Parquet and CSV exports and a run summary."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pixelfold import runtime, storage
from pixelfold.batches import create_small_dataframe
from pixelfold.operators.pca import N_COMPONENTS, check_component_count
from pixelfold.plans.extraction import Extraction, extract_features
from pixelfold.plans.outputs import Outputs
from pixelfold.plans.reduction import Reduction, export, reduce_features
from pixelfold.plans.resumable import ResumableExtraction
from pixelfold.plans.staging import Staging, stage_archives
from pixelfold.reports import log_info
from pixelfold.sources.archives import DATASET_FOLDERS
from pixelfold.sources.networks import Network, output_width
from pixelfold.sources.tables import check_row_counts
from pixelfold.sources.tree import FileTree

SUMMARY_SCHEMA = (
    "n_scanned bigint, n_rejected bigint, n_images bigint, n_classes bigint, input_dim int, output_dim int, "
    "explained_variance_pct double, features_location string, parquet_location string, csv_location string"
)


@dataclass(frozen=True)
class Run:
    """The results of a completed pipeline run."""

    extraction: Extraction
    reduction: Reduction
    outputs: Outputs

    def facts(self) -> dict:
        """Return the run's metrics and output locations, keyed by summary column name."""
        extraction = self.extraction
        reducer = self.reduction.reducer
        return {
            "n_scanned": extraction.n_scanned,
            "n_rejected": extraction.n_rejected,
            "n_images": extraction.n_images,
            "n_classes": extraction.n_labels,
            "input_dim": reducer.scaler.width,
            "output_dim": reducer.n_components,
            "explained_variance_pct": reducer.explained_variance_pct,
            "features_location": self.outputs.features,
            "parquet_location": self.outputs.reduced,
            "csv_location": self.outputs.csv,
        }

    def summary(self) -> DataFrame:
        return create_small_dataframe(
            self.reduction.reduced.sparkSession, SUMMARY_SCHEMA, **self.facts()
        )


def run(
    spark: SparkSession,
    tree: FileTree,
    output: str,
    network: Network,
    n_components: int = N_COMPONENTS,
    single_file: bool = True,
    n_slices: int | None = None,
    partitions: int | None = None,
    cache: bool = False,
) -> Run:
    """Write ``Results``, ``Results_PCA`` and ``Results_CSV`` under ``output`` and check that their row counts match.

    With ``n_slices``, features are committed one slice at a time, so rerunning an interrupted job extracts only the
    missing slices. Otherwise, ``partitions`` sets the number of extraction tasks. ``cache`` caches the features on
    the executors between the fit and the projection, which saves a scan.
    """
    outputs = Outputs(output)
    feature_width = output_width(network)
    check_component_count(n_components, feature_width)
    if n_slices:
        extraction = ResumableExtraction(
            spark, tree, outputs, network, n_slices
        ).finish()
    else:
        extraction = extract_features(spark, tree, outputs, network, partitions)
    with runtime.cached(extraction.features) if cache else nullcontext():
        reduction = reduce_features(
            extraction.features, feature_width, outputs, n_components
        )
    export(reduction, outputs, single_file)
    check_row_counts(reduction.reducer.scaler.count, feature=extraction.features)
    result = Run(extraction, reduction, outputs)
    log_info(f"finished: {result.facts()}")
    return result


def stage_and_run(
    archives: DataFrame,
    tree: FileTree,
    output: str,
    network: Network,
    folders: tuple[str, ...] = DATASET_FOLDERS,
    **run_options,
) -> tuple[Staging, Run]:
    """Extract archives under the tree's root, then call :func:`run` on the tree."""
    spark = archives.sparkSession
    staging = stage_archives(archives, tree.root, Outputs(output), folders)
    if not storage.exists(spark, tree.location):
        raise ValueError(f"the archives hold no images under {tree.folder!r}")
    return staging, run(spark, tree, output, network, **run_options)
