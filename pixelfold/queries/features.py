"""Queries that validate, profile, standardise and reduce the stored feature table."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.functions import paths
from pixelfold.operators import (
    approximate,
    pca,
    quantiles,
    scaling,
    validation,
    variance,
)
from pixelfold.operators.mllib import StandardizedPCA
from pixelfold.operators.pca import N_COMPONENTS
from pixelfold.operators.recognition import split_by_path
from pixelfold.plans import reduction
from pixelfold.queries.inputs import (
    FEATURE_VALUES_SQL,
    new_outputs,
    read_valid_features,
)
from pixelfold.sources.tables import (
    EMBEDDING_WIDTH,
    FEATURE_WIDTH,
    read_table,
    write_parquet,
)
from pixelfold.sources.wide_csv import to_wide

FEATURE_VALIDATION_SQL = f"""
SELECT path, label, len(features)::INT AS n_values, reason,
       (CASE reason WHEN 'null_element' THEN null_at WHEN 'not_finite' THEN infinite_at END - 1)::INT AS first_bad_dim
FROM (
    SELECT *, list_position([x IS NULL FOR x IN features], true) AS null_at,
           list_position([isfinite(x) FOR x IN features], false) AS infinite_at,
           CASE WHEN features IS NULL THEN 'null_vector' WHEN len(features) <> {FEATURE_WIDTH} THEN 'wrong_length'
                WHEN null_at > 0 THEN 'null_element' WHEN infinite_at > 0 THEN 'not_finite' END AS reason
    FROM image_features
) WHERE reason IS NOT NULL
"""


def feature_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feature vectors that would fail or corrupt a fit, recording the first validation error for each."""
    invalid = validation.filter_invalid_rows(
        read_table(spark, data_dir, "image_features"), "features", FEATURE_WIDTH
    )
    return write_parquet(
        invalid, new_outputs(spark, "validation").quarantine("features")
    )


SCALER_STATS_SQL = f"""
SELECT dim, count(*) AS n, avg(x) AS mean, coalesce(stddev_samp(x), 0) AS std FROM ({FEATURE_VALUES_SQL}) GROUP BY dim
"""


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of each feature dimension."""
    scaler = scaling.fit_scaler(read_valid_features(spark, data_dir))
    return scaling.statistics_table(spark, scaler).select("dim", "n", "mean", "std")


STANDARDIZE_FEATURES_SQL = f"""
SELECT path, label, list(if(std = 0, 0, (x - mean) / std) ORDER BY dim) AS features_scaled
FROM ({FEATURE_VALUES_SQL}) JOIN ({SCALER_STATS_SQL}) USING (dim) GROUP BY path, label
"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise valid feature vectors to zero mean and unit variance in each dimension."""
    return scaling.standardize(read_valid_features(spark, data_dir))


SPLIT_DRIFT_SQL = f"""
SELECT dim::INT AS dim, avg(x) FILTER (training) AS training_mean, avg(x) FILTER (NOT training) AS test_mean,
       stddev_samp(x) FILTER (training) AS training_std, stddev_samp(x) FILTER (NOT training) AS test_std,
       (test_mean - training_mean) / nullif(training_std, 0) AS shift
FROM range({FEATURE_WIDTH}) dims(dim) LEFT JOIN ({FEATURE_VALUES_SQL}) USING (dim) GROUP BY dim
"""


def split_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift per dimension to check whether a scaler fitted on the training split suits the test split."""
    return scaling.split_drift(read_valid_features(spark, data_dir), FEATURE_WIDTH)


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dimension's distribution to detect inactive, sparse and saturated dimensions before scaling."""
    return quantiles.profile_dimensions(read_valid_features(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature correlation matrix to identify redundant dimensions."""
    return variance.correlation_table(
        spark, pca.fit_moments(read_valid_features(spark, data_dir))
    )


def pca_components(
    spark: SparkSession, data_dir: str, n_components: int = N_COMPONENTS
) -> DataFrame:
    """Fit and save a PCA model, then return the reloaded model's principal components."""
    features = read_table(spark, data_dir, "image_features")
    location = new_outputs(spark, "fit").model("reducer")
    return variance.components_table(
        spark, reduction.fit_and_save(features, FEATURE_WIDTH, location, n_components)
    )


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the individual and cumulative explained variance ratio for each component."""
    return variance.explained_variance(
        spark, pca.fit_reducer(read_valid_features(spark, data_dir))
    )


def components_for_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of components needed to reach each explained variance threshold."""
    return variance.components_for_variance(
        spark, pca.fit_moments(read_valid_features(spark, data_dir))
    )


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PCA reconstruction error of each image's standardised feature vector."""
    features = read_valid_features(spark, data_dir)
    return pca.reconstruction_error(features, pca.fit_reducer(features))


def reduce_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the stored features, project them onto the leading components and write the reduced table."""
    features = read_table(spark, data_dir, "image_features")
    return reduction.reduce_features(
        features, FEATURE_WIDTH, new_outputs(spark, "reduction")
    ).reduced


def reduce_ml_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the :func:`reduce_features` scores with the MLlib stage, converting arrays to ML vectors and back."""
    features = read_valid_features(spark, data_dir).withColumn(
        "features", array_to_vector("features")
    )
    reduced = StandardizedPCA().fit(features).transform(features)
    return reduced.select(
        "path",
        "label",
        vector_to_array("pca_features", "float32").alias("pca_features"),
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the stored features, write and validate the Parquet and CSV exports, and return a one-row summary."""
    features = read_table(spark, data_dir, "image_features")
    outputs = new_outputs(spark, "reduction")
    result = reduction.reduce_features(features, FEATURE_WIDTH, outputs)
    reduction.export(result, outputs)
    return reduction.summarize_run(features, result, outputs)


def project_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a PCA model on the training split, then project the test split with the reloaded model."""
    training, test = split_by_path(read_table(spark, data_dir, "image_features"))
    reducer = reduction.fit_and_save(
        training, FEATURE_WIDTH, new_outputs(spark, "fit").model("reducer")
    )
    return pca.project(
        validation.filter_valid_rows(test, "features", FEATURE_WIDTH), reducer
    )


def update_fitted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split, update the saved model with the remaining rows and report the component changes."""
    initial_batch, update_batch = split_by_path(
        read_table(spark, data_dir, "image_features")
    )
    outputs = new_outputs(spark, "update")
    reduction.fit_updatable(initial_batch, FEATURE_WIDTH, outputs.model("before"))
    return reduction.update_model(
        update_batch, outputs.model("before"), outputs.model("after")
    )


def bucket_run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate PCA model for each storage bucket and return their summaries for comparison."""
    features = read_valid_features(spark, data_dir).withColumn(
        "bucket_name", paths.get_segment("path", 3)
    )
    return variance.summaries_by_group(features, "bucket_name")


def embedding_scores_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standardisation and PCA to the ``embeddings`` table, returning one column per score."""
    embeddings = validation.filter_valid_rows(
        read_table(spark, data_dir, "embeddings"), "embedding", EMBEDDING_WIDTH
    )
    reduced = pca.project(
        embeddings, pca.fit_reducer(embeddings, "embedding"), "embedding"
    )
    return to_wide(reduced, "pca_features", N_COMPONENTS, keep=("vec_id", "label"))


def pca_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit principal components iteratively. Intended for vectors too high-dimensional for a covariance matrix."""
    reducer, n_passes = approximate.fit_iteratively(
        read_valid_features(spark, data_dir)
    )
    return variance.components_table(spark, reducer).withColumn(
        "n_passes", F.lit(n_passes)
    )


def pca_sampled_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit principal components on a sample and report the full dataset's variance along each one."""
    reducer, n_sampled = approximate.fit_on_sample(read_valid_features(spark, data_dir))
    return variance.components_table(spark, reducer).select(
        "component",
        F.lit(n_sampled).cast("bigint").alias("n_sampled"),
        "loadings",
        F.col("eigenvalue").alias("variance"),
    )


def random_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly project valid vectors in a single pass without fitting, approximately preserving distances."""
    projected = approximate.randomly_projected("features", FEATURE_WIDTH)
    return read_valid_features(spark, data_dir).select(
        "path", "label", projected.alias("projected")
    )
