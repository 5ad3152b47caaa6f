"""A linear classifier on reduced features: regularised discriminant analysis (Friedman, 1989).

The within-class covariance is shrunk towards a scaled identity matrix. Full shrinkage gives a nearest-centroid
classifier, which is used unless cross-validation on the training rows shows a significant gain from less shrinkage.
Class priors are uniform, so classes with few training rows are not penalised. Fitting takes three passes and does not
shuffle the input rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.batches import collect_if_small, create_small_dataframe, to_matrix
from pixelfold.operators.centres import group_sums, tile_slices
from pixelfold.operators.classes import centroids, filter_labelled
from pixelfold.operators.summaries import sum_over_rows
from pixelfold.sources.networks import softmax

SHRINKAGES = (1.0, 0.7, 0.4, 0.2, 0.1, 0.03, 0.003)
N_FOLDS = 5
# Sign test threshold: a gain is significant if wins exceed losses by this many standard deviations.
MIN_SIGNIFICANT_GAIN = 4.0


@dataclass(frozen=True)
class LinearClassifier:
    """Class probabilities are ``softmax(x @ weights + bias)``, in the order of ``labels``."""

    labels: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def nbytes(self) -> int:
        return self.labels.nbytes + self.weights.nbytes + self.bias.nbytes

    def most_probable(self, matrix: np.ndarray) -> pa.StructArray:
        predictions = []
        for tile in tile_slices(len(matrix), len(self.labels)):
            probabilities = softmax(matrix[tile] @ self.weights + self.bias)
            columns = pa.array(
                self.labels[probabilities.argmax(axis=1)].tolist()
            ), probabilities.max(axis=1)
            predictions.append(
                pa.StructArray.from_arrays(columns, ["predicted", "probability"])
            )
        return pa.concat_arrays(predictions)


@dataclass(frozen=True)
class _FoldStatistics:
    """Per-fold sufficient statistics: class counts, and sums and cross-products of residuals from the class ``means``."""

    means: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    products: np.ndarray

    @property
    def nbytes(self) -> int:
        return (
            self.means.nbytes
            + self.counts.nbytes
            + self.sums.nbytes
            + self.products.nbytes
        )

    def discriminant(
        self, shrinkage: float, held_out_fold: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit weights and bias on all folds except ``held_out_fold``. A class absent from them is never predicted."""
        is_train = np.arange(N_FOLDS) != held_out_fold
        counts = self.counts[is_train].sum(axis=0)
        sums = self.sums[is_train].sum(axis=0)
        shifts = sums / np.maximum(counts, 1)[:, None]
        within_cov = (self.products[is_train].sum(axis=0) - shifts.T @ sums) / max(
            counts.sum() - np.count_nonzero(counts), 1
        )
        grand_mean = self.means.mean(axis=0)
        offsets = self.means + shifts - grand_mean
        n_features = len(grand_mean)
        # Classes of identical rows have zero variance; any small variance floor is enough to separate them.
        variance = (
            max(np.trace(within_cov), 1e-6 * np.square(offsets).sum(axis=1).mean())
            / n_features
            or 1.0
        )
        weights = np.linalg.solve(
            (1 - shrinkage) * within_cov + shrinkage * variance * np.eye(n_features),
            offsets.T,
        )
        return weights, np.where(
            counts > 0,
            -np.einsum("ij,ji->i", grand_mean + offsets / 2, weights),
            -np.inf,
        )

    def wins_and_losses(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count each shrinkage's wins and losses against the nearest-centroid baseline on held-out rows.

        A win is a row that the shrinkage classifies correctly and the baseline does not; a loss is the reverse.
        """
        points, class_ids, folds = _split_columns(matrix)
        correct = np.empty((len(SHRINKAGES), len(points)), bool)
        for fold in np.unique(folds):
            fold_indices = np.flatnonzero(folds == fold)
            for is_correct, shrinkage in zip(correct, SHRINKAGES):
                weights, bias = self.discriminant(shrinkage, fold)
                for indices in (
                    fold_indices[tile]
                    for tile in tile_slices(len(fold_indices), len(bias))
                ):
                    is_correct[indices] = (points[indices] @ weights + bias).argmax(
                        axis=1
                    ) == class_ids[indices]
        return (correct > correct[0]).sum(axis=1), (correct < correct[0]).sum(axis=1)


def fit_classifier(training: DataFrame, n_features: int) -> LinearClassifier:
    """Fit a classifier on valid rows with ``label`` and ``pca_features`` columns, ignoring unlabelled rows."""
    training = filter_labelled(training)
    max_classes = runtime.MAX_BROADCAST_BYTES // (8 * (N_FOLDS + 2) * n_features)
    classes = collect_if_small(
        centroids(training, n_features), max_classes, runtime.MAX_BROADCAST_BYTES
    )
    if classes is None:
        raise ValueError(
            "there are too many classes for a classifier that every worker can hold"
        )
    if not classes.num_rows:
        raise ValueError("training a classifier needs at least one labelled row")
    classes = classes.sort_by("label")
    labels = classes["label"].to_pylist()
    means = to_matrix(classes["centroid"])
    class_ids = create_small_dataframe(
        training.sparkSession,
        "label string, no int",
        label=labels,
        no=np.arange(len(labels)),
    )
    # Assign folds by hash so that duplicate vectors cannot leak between training and validation.
    class_and_fold = F.array(
        "no", F.pmod(F.xxhash64("pca_features"), F.lit(N_FOLDS))
    ).cast("array<double>")
    assembled = training.join(F.broadcast(class_ids), "label").select(
        F.concat("pca_features", class_and_fold).alias("row")
    )

    statistics = _FoldStatistics(
        means, *sum_over_rows(assembled, "row", means, _fold_sums)
    )
    wins, losses = sum_over_rows(
        assembled, "row", statistics, _FoldStatistics.wins_and_losses
    )
    significant_gains = np.where(
        wins - losses > MIN_SIGNIFICANT_GAIN * np.sqrt(wins + losses), wins - losses, 0
    )
    return LinearClassifier(
        np.array(labels),
        *statistics.discriminant(SHRINKAGES[significant_gains.argmax()]),
    )


def _split_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the matrix into feature vectors and its last two columns, the class ID and the fold."""
    return matrix[:, :-2], matrix[:, -2].astype(int), matrix[:, -1].astype(int)


def _fold_sums(
    means: np.ndarray, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points, class_ids, folds = _split_columns(matrix)
    residuals = points - means[class_ids]
    group_ids = folds * len(means) + class_ids
    n_groups = N_FOLDS * len(means)
    return (
        np.bincount(group_ids, minlength=n_groups).reshape(N_FOLDS, -1),
        group_sums(residuals, group_ids, n_groups).reshape(N_FOLDS, *means.shape),
        np.stack(
            [
                residuals[folds == fold].T @ residuals[folds == fold]
                for fold in range(N_FOLDS)
            ]
        ),
    )
