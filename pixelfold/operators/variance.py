"""PCA diagnostics: explained variance, feature correlations and comparisons between fits."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.batches import create_small_dataframe
from pixelfold.operators.pca import N_COMPONENTS, Moments, Reducer
from pixelfold.operators.summaries import Report, summarize_groups
from pixelfold.sources.tables import materialize

VARIANCE_TARGETS = (50, 80, 90, 95, 99)
ROUNDING_SLACK = 1e-10


def components_table(spark: SparkSession, reducer: Reducer) -> DataFrame:
    return create_small_dataframe(
        spark,
        "component int, eigenvalue double, loadings array<double>",
        component=np.arange(reducer.n_components),
        eigenvalue=reducer.eigenvalues,
        loadings=reducer.components,
    )


def explained_variance(spark: SparkSession, reducer: Reducer) -> DataFrame:
    """Return each component's explained variance ratio and the cumulative ratio; null if total variance is zero."""
    return create_small_dataframe(
        spark,
        "component int, ratio double, cumulative double",
        component=np.arange(reducer.n_components),
        ratio=reducer.variance_ratios,
        cumulative=reducer.cumulative_ratios,
    )


def components_for_variance(
    spark: SparkSession, moments: Moments, target_pcts: Sequence[int] = VARIANCE_TARGETS
) -> DataFrame:
    """Return the minimum component count for each explained variance target; null if total variance is zero."""
    cumulative_variance = np.cumsum(moments.eigenvalues())
    n_components = reached_pct = None
    if cumulative_variance[-1]:
        cumulative_pcts = 100 * cumulative_variance / cumulative_variance[-1]
        cutoff_indices = np.searchsorted(
            cumulative_pcts, np.array(target_pcts) - ROUNDING_SLACK
        )
        n_components = cutoff_indices + 1
        reached_pct = cumulative_pcts[cutoff_indices]
    return create_small_dataframe(
        spark,
        "target_pct int, n_components int, reached_pct double",
        target_pct=list(target_pcts),
        n_components=n_components,
        reached_pct=reached_pct,
    )


def correlation_table(spark: SparkSession, moments: Moments) -> DataFrame:
    """Return each dimension's correlation matrix row and its maximum absolute correlation with another dimension."""
    correlations = moments.correlation()
    abs_correlations = np.abs(correlations)
    np.fill_diagonal(abs_correlations, 0)
    return create_small_dataframe(
        spark,
        "dim int, correlations array<double>, max_other double",
        dim=np.arange(len(correlations)),
        correlations=correlations,
        max_other=abs_correlations.max(axis=1),
    )


def compare_fits(spark: SparkSession, before: Reducer, after: Reducer) -> DataFrame:
    """Compare two fits by component. ``alignment`` is the absolute cosine similarity: 1 for an unchanged direction."""
    return create_small_dataframe(
        spark,
        "component int, n_before bigint, n_after bigint, eigenvalue_before double, eigenvalue_after double, "
        "alignment double",
        component=np.arange(before.n_components),
        n_before=before.scaler.count,
        n_after=after.scaler.count,
        eigenvalue_before=before.eigenvalues,
        eigenvalue_after=after.eigenvalues,
        alignment=np.abs(np.einsum("ij,ij->i", before.components, after.components)),
    )


def summaries_by_group(
    df: DataFrame,
    key_col: str,
    vector_col: str = "features",
    n_components: int = N_COMPONENTS,
) -> DataFrame:
    """Fit PCA separately on each group of labelled rows and report its size and explained variance."""

    def build_columns(moments: Moments) -> dict:
        n_varying = int(moments.scaler.varying.sum())
        variance_pcts = 100 * moments.eigenvalues() / (n_varying or np.nan)
        return {
            "n_images": moments.scaler.count,
            "n_varying": n_varying,
            "first_component_pct": variance_pcts[0],
            "explained_variance_pct": variance_pcts[:n_components].sum(),
        }

    schema = "n_images bigint, n_varying int, first_component_pct double, explained_variance_pct double"
    summaries_df = summarize_groups(
        df,
        key_col,
        vector_col,
        Moments.of,
        Moments.merge,
        Report(schema, build_columns),
    )
    labels_df = df.select(F.col(key_col).alias("_group"), "label").distinct()
    class_counts_df = materialize(labels_df.groupBy("_group").count(), "classes")
    return summaries_df.join(
        class_counts_df, F.col(key_col).eqNullSafe(F.col("_group"))
    ).select(
        key_col,
        "n_images",
        F.col("count").alias("n_classes"),
        "n_varying",
        "first_component_pct",
        "explained_variance_pct",
    )
