"""Fit PCA on a saved feature table and write the model, the reduced table and its CSV export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold import runtime, storage
from pixelfold.batches import create_small_dataframe
from pixelfold.operators import dataset, pca, variance
from pixelfold.operators.pca import N_COMPONENTS, Moments, Reducer
from pixelfold.operators.validation import filter_valid_rows, with_validation_errors
from pixelfold.plans.outputs import Outputs
from pixelfold.reports import log_info
from pixelfold.sources import wide_csv
from pixelfold.sources.model_files import load_model, save_model
from pixelfold.sources.tables import check_row_counts, write_parquet

SUMMARY_SCHEMA = (
    "n_loaded bigint, n_images bigint, n_classes bigint, input_dim int, output_dim int, "
    "explained_variance_pct double, parquet_location string, csv_location string"
)
PREVIEW_SCORES = 3


@dataclass(frozen=True)
class Reduction:
    """A saved table of PCA scores and the model that produced it."""

    reduced: DataFrame
    reducer: Reducer


def fit_and_save(
    features_df: DataFrame,
    width: int,
    model_path: str,
    n_components: int = N_COMPONENTS,
) -> Reducer:
    """Fit a reducer on the valid rows, save it and return it reloaded, so the applied model matches the saved one."""
    spark = features_df.sparkSession
    pca.check_component_count(n_components, width)
    save_model(
        spark,
        pca.fit_reducer(
            filter_valid_rows(features_df, "features", width), "features", n_components
        ),
        model_path,
    )
    reducer = load_model(spark, Reducer, model_path)
    log_info(
        f"{n_components} components explain {reducer.explained_variance_pct}% of the variance"
    )
    return reducer


def apply_reducer(
    features_df: DataFrame, reducer: Reducer, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write and return the PCA scores of valid rows, and quarantine invalid rows with their validation errors.

    The wide feature table is read once. Only the narrow result is cached for the two writes.
    """
    validated_df = with_validation_errors(
        features_df.select("path", "label", "features"),
        "features",
        reducer.scaler.width,
    )
    is_valid = F.col("reason").isNull()
    with runtime.cached(pca.project(validated_df, reducer)) as scores_df:
        write_parquet(scores_df.where(~is_valid).drop("pca_features"), quarantine_path)
        return write_parquet(
            scores_df.where(is_valid).select("path", "label", "pca_features"),
            output_path,
            legacy=True,
        )


def reduce_features(
    features_df: DataFrame,
    width: int,
    outputs: Outputs,
    n_components: int = N_COMPONENTS,
) -> Reduction:
    """Standardise features, project them onto the top components, and save the model and scores. Takes two passes."""
    reducer = fit_and_save(features_df, width, outputs.model("reducer"), n_components)
    return Reduction(
        apply_reducer(
            features_df, reducer, outputs.reduced, outputs.quarantine("features")
        ),
        reducer,
    )


def export(reduction: Reduction, outputs: Outputs, single_file: bool = True) -> None:
    """Export the saved scores as a wide CSV, then save and log a five-row sample.

    The Parquet and CSV row counts are both checked against the number of rows used in the fit.
    """
    reducer = reduction.reducer
    csv_df = wide_csv.write_csv(
        reduction.reduced, outputs.csv, reducer.n_components, single_file
    )
    check_row_counts(reducer.scaler.count, parquet=reduction.reduced, csv=csv_df)
    first_scores = (
        F.slice("pca_features", 1, PREVIEW_SCORES).cast("string").alias("first_scores")
    )
    sample_df = dataset.preview(reduction.reduced).select(
        "path_shown", "label_shown", first_scores
    )
    sample_text = "\n".join(" | ".join(map(str, row)) for row in sample_df.collect())
    storage.write_bytes(
        sample_df.sparkSession, outputs.sample, f"{sample_text}\n".encode()
    )
    log_info(f"sample rows:\n{sample_text}")


def summarize_run(
    features_df: DataFrame, reduction: Reduction, outputs: Outputs
) -> DataFrame:
    """Return a one-row run summary with row and class counts, dimensions, explained variance and output paths."""
    n_images, n_classes = dataset.profile(reduction.reduced).first()
    return create_small_dataframe(
        features_df.sparkSession,
        SUMMARY_SCHEMA,
        n_loaded=features_df.count(),
        n_images=n_images,
        n_classes=n_classes,
        input_dim=reduction.reducer.scaler.width,
        output_dim=reduction.reducer.n_components,
        explained_variance_pct=reduction.reducer.explained_variance_pct,
        parquet_location=outputs.reduced,
        csv_location=outputs.csv,
    )


@dataclass(frozen=True)
class UpdatableModel:
    """A reducer together with the moments of its training data."""

    moments: Moments
    reducer: Reducer


def fit_updatable(
    features_df: DataFrame,
    width: int,
    model_path: str,
    n_components: int = N_COMPONENTS,
) -> None:
    """Fit on the valid rows and save the reducer with its moments, so :func:`update_model` need not reread the rows."""
    moments = pca.fit_moments(filter_valid_rows(features_df, "features", width))
    save_model(
        features_df.sparkSession,
        UpdatableModel(moments, Reducer.from_moments(moments, n_components)),
        model_path,
    )


def update_model(
    new_features_df: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Incrementally update a saved model and save the result, which equals a full refit on the old and new rows.

    Return a per-component comparison of the previous and updated models.
    """
    spark = new_features_df.sparkSession
    previous_model = load_model(spark, UpdatableModel, model_path)
    valid_df = filter_valid_rows(
        new_features_df, "features", previous_model.moments.scaler.width
    )
    moments = pca.aggregate_moments(valid_df, earlier=previous_model.moments)
    updated_model = UpdatableModel(
        moments, Reducer.from_moments(moments, previous_model.reducer.n_components)
    )
    save_model(spark, updated_model, output_path)
    return variance.compare_fits(spark, previous_model.reducer, updated_model.reducer)


def load_exports(lines_df: DataFrame, n_scores: int, quarantine_path: str) -> DataFrame:
    """Parse exported CSV lines into labelled vectors, and copy malformed lines to quarantine with their raw text."""
    parsed_df = wide_csv.parse_lines(lines_df, n_scores)
    write_parquet(
        parsed_df.where(~F.col("ok")).select(lines_df.columns), quarantine_path
    )
    return parsed_df.drop("line_text")
