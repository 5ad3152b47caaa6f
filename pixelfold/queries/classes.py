"""Queries for class statistics, clustering and classification in PCA space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.operators import classes, clustering, layout, pca, recognition
from pixelfold.operators.pca import N_COMPONENTS
from pixelfold.operators.recognition import split_by_path
from pixelfold.plans.transfer import train_and_evaluate
from pixelfold.queries.inputs import (
    VALID_SCORES_SQL,
    new_outputs,
    read_valid_features,
    read_valid_scores,
)
from pixelfold.sources.tables import materialize

SCORE_VALUES_SQL = f"""
SELECT label, training, unnest(v) AS x, (generate_subscripts(v, 1) - 1)::INT AS component FROM ({VALID_SCORES_SQL})
"""
CENTRES_SQL = f"""
SELECT label, list(mean ORDER BY component) AS centre
FROM (SELECT label, component, avg(x) AS mean FROM ({SCORE_VALUES_SQL}) GROUP BY ALL) GROUP BY label
"""
TRAINING_CENTRES_SQL = f"""
SELECT label, list(mean ORDER BY component) AS centre
FROM (SELECT label, component, avg(x) AS mean FROM ({SCORE_VALUES_SQL}) WHERE training GROUP BY ALL)
WHERE label IS NOT NULL GROUP BY label
"""

CLASS_CENTROIDS_SQL = f"""
SELECT c.label, count(*) AS n_images, centre AS centroid, sqrt(avg(list_distance(v, centre) ** 2)) AS rms_distance,
       max(list_distance(v, centre)) AS max_distance
FROM ({VALID_SCORES_SQL}) r JOIN ({CENTRES_SQL}) c ON r.label IS NOT DISTINCT FROM c.label GROUP BY ALL
"""


def class_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's centroid and the RMS and maximum distance of its images from that centroid."""
    return classes.class_spread(read_valid_scores(spark, data_dir), N_COMPONENTS)


COMPONENT_CLASS_SEPARATION_SQL = f"""
WITH means AS (
    SELECT *, avg(x) OVER (PARTITION BY component, label) AS class_mean, avg(x) OVER (PARTITION BY component) AS mean
    FROM ({SCORE_VALUES_SQL}) WHERE label IS NOT NULL
), sums AS (
    SELECT component, count(*) AS n, count(DISTINCT label) AS g, sum((class_mean - mean) ** 2) AS outer_sum,
           sum((x - class_mean) ** 2) AS inner_sum
    FROM means GROUP BY component
)
SELECT component, outer_sum / nullif(outer_sum + inner_sum, 0) AS between_share,
       (outer_sum / nullif(g - 1, 0)) / nullif(inner_sum / nullif(n - g, 0), 0) AS f_ratio
FROM sums
"""


def component_class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class separation per component using the between-class variance share and the ANOVA F-ratio."""
    return classes.class_separation(read_valid_scores(spark, data_dir))


CLOSEST_CLASSES_SQL = f"""
SELECT label, row_number() OVER (PARTITION BY label ORDER BY distance, other_label)::INT AS rank, other_label, distance
FROM (
    SELECT a.label, b.label AS other_label, list_distance(a.centre, b.centre) AS distance
    FROM ({CENTRES_SQL}) a JOIN ({CENTRES_SQL}) b ON a.label <> b.label
) QUALIFY rank <= 3
"""


def closest_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's three nearest classes by centroid distance, to identify likely misclassifications."""
    return classes.closest_classes(read_valid_scores(spark, data_dir), N_COMPONENTS)


CLASS_TYPICAL_IMAGES_SQL = f"""
SELECT label, row_number() OVER (PARTITION BY label ORDER BY list_distance(v, centre), path)::INT AS rank, path,
       list_distance(v, centre) AS distance
FROM ({VALID_SCORES_SQL}) JOIN ({CENTRES_SQL}) USING (label) QUALIFY rank <= 5
"""


def class_typical_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five images nearest to each class centroid as a preview of the class."""
    return classes.typical_images(read_valid_scores(spark, data_dir), N_COMPONENTS)


SCORE_DENSITY_GRID_SQL = f"""
SELECT cell_x, cell_y, sum(n)::BIGINT AS n_images, count(label) AS n_labels,
       first(label ORDER BY n DESC, label) FILTER (label IS NOT NULL) AS top_label,
       coalesce(max(n) FILTER (label IS NOT NULL), 0) AS top_count
FROM (
    SELECT floor(v[1] / 2)::BIGINT AS cell_x, floor(v[2] / 2)::BIGINT AS cell_y, label, count(*) AS n
    FROM ({VALID_SCORES_SQL}) GROUP BY ALL
) GROUP BY cell_x, cell_y
"""


def score_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin images on the first two components so that a scatter plot can be drawn at any data size."""
    return classes.density_grid(read_valid_scores(spark, data_dir))


def image_map_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D embedding (``x``, ``y``) of the images that keeps neighbours in PCA space close together."""
    return layout.compute_layout(read_valid_scores(spark, data_dir))


def cluster_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run unsupervised clustering on the images, with the number of clusters set to the number of classes."""
    scores = read_valid_scores(spark, data_dir)
    clusters = clustering.fit_clusters(
        scores, max(scores.agg(F.count_distinct("label")).first()[0], 1)
    )
    return clustering.assign_clusters(scores, clusters).drop("pca_features")


NEAREST_CENTROID_SQL = f"""
SELECT DISTINCT ON (path) path, t.label, c.label AS predicted, list_distance(v, centre) AS distance
FROM ({VALID_SCORES_SQL}) t LEFT JOIN ({TRAINING_CENTRES_SQL}) c ON true
WHERE NOT training ORDER BY path, distance, predicted
"""


def nearest_centroid_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test image by its nearest training centroid. This is the baseline classifier."""
    return recognition.predict_nearest_centroid(
        *split_by_path(read_valid_scores(spark, data_dir)), N_COMPONENTS
    )


CLASS_CONFUSION_SQL = f"""
SELECT label, predicted, count(*) AS n_images, n_images / sum(n_images) OVER (PARTITION BY label) AS share_of_label,
       n_images / sum(n_images) OVER (PARTITION BY predicted) AS share_of_predicted
FROM ({NEAREST_CENTROID_SQL}) WHERE label IS NOT NULL AND predicted IS NOT NULL GROUP BY label, predicted
"""


def class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline classifier's confusion matrix on the test split, with recall and precision."""
    return recognition.confusion_matrix(nearest_centroid_classify(spark, data_dir))


NEIGHBOUR_VOTE_SQL = f"""
WITH scores AS ({VALID_SCORES_SQL}), voters AS (
    SELECT t.path, t.label, s.label AS predicted,
           row_number() OVER (PARTITION BY t.path ORDER BY list_distance(t.v, s.v), s.path) AS rank
    FROM scores t LEFT JOIN scores s ON s.training AND s.label IS NOT NULL WHERE NOT t.training QUALIFY rank <= 5
)
SELECT DISTINCT ON (path) path, label, predicted, count(predicted)::INT AS votes
FROM voters GROUP BY path, label, predicted ORDER BY path, votes DESC, min(rank)
"""


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test image by a vote of its five nearest neighbours in the training split."""
    return recognition.predict_knn(
        *split_by_path(read_valid_scores(spark, data_dir)), N_COMPONENTS
    )


def classifier_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear classifier to replace the network's classification head, and predict on the test split."""
    training, test = split_by_path(read_valid_scores(spark, data_dir))
    return train_and_evaluate(
        training, test, N_COMPONENTS, new_outputs(spark, "classifier")
    ).predictions


def component_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline classifier's test accuracy across component counts, to help choose ``n_components``."""
    features = read_valid_features(spark, data_dir)
    reducer = pca.fit_reducer(
        split_by_path(features)[0], n_components=max(recognition.COMPONENT_COUNTS)
    )
    return recognition.compare_component_counts(
        *split_by_path(materialize(pca.project(features, reducer), "scores"))
    )
