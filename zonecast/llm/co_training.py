"""Document quality classifier co-trained on two feature views (Blum and Mitchell, 1998).

One logistic regression uses content features and the other uses page metadata. Both are first
fitted on labelled documents. In each round, one model's confident predictions on unlabelled
documents become pseudo-labels for the other. The final score combines their calibrated outputs.

Pseudo-labels are never collected to the driver. Each round aggregates a fixed-size quadratic
bound on their logistic loss (Jaakkola and Jordan, 2000) and refits each model with that bound.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.errors import SettingsError
from zonecast.llm.quality_views import CONTENT_SIZE, METADATA_SIZE, extract_features
from zonecast.llm.support.expressions import (
    WORD_PATTERN,
    coalesce_empty,
    temp_column_name,
)
from zonecast.llm.support.tables import Workspace
from zonecast.llm.support.tasks import make_arrow_udf, map_partitions
from zonecast.operators.joins import skew_join

_NUM_FEATURES = CONTENT_SIZE + METADATA_SIZE
_VIEW_SLICES = (slice(0, CONTENT_SIZE), slice(CONTENT_SIZE, _NUM_FEATURES))
_NUM_FOLDS = 3
_L2_PENALTY = 0.03


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    At most `max_labelled` labelled documents, sampled by hash, are collected for fitting. A
    prediction with a calibrated probability of at least `confidence` becomes a pseudo-label. The
    total weight of a view's pseudo-labels is capped at `pseudo_weight` times the sample size.
    """

    rounds: int = 3
    confidence: float = 0.97
    pseudo_weight: float = 0.25
    max_labelled: int = 10_000

    def __post_init__(self):
        if not (self.rounds >= 0 and self.pseudo_weight >= 0):
            raise SettingsError("rounds and pseudo_weight must not be negative")
        if not 0.5 < self.confidence <= 1:
            raise SettingsError("confidence must be above 0.5 and 1 at most")
        if self.max_labelled < 1:
            raise SettingsError("max_labelled must be positive")


class ViewClassifier(NamedTuple):
    """Logistic regression on one view's feature columns, with Platt scaling coefficients."""

    columns: slice
    weights: np.ndarray
    calibration: np.ndarray

    def design(self, features: np.ndarray) -> np.ndarray:
        """Return the design matrix: this view's feature columns plus an intercept."""
        return _add_intercept(features[:, self.columns])

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds that each document is high quality."""
        return _add_intercept(self.design(features) @ self.weights) @ self.calibration


@dataclass(frozen=True)
class QualityClassifier:
    """Both view classifiers, their stacking weights, and pseudo-labels received per round."""

    content: ViewClassifier
    metadata: ViewClassifier
    combination: np.ndarray
    exchanged: tuple[tuple[int, int], ...]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `quality_score`, `kept`, `content_score` and `metadata_score` without a shuffle.

        Scores are probabilities of high quality, and `kept` is `quality_score >= threshold`.
        Text with no words has a `quality_score` of 0. Null metadata is treated as empty or 0.
        """

        def predict_proba(*columns: pa.Array) -> pa.Array:
            features = extract_features(*columns)
            logits = np.column_stack(
                [v.log_odds(features) for v in (self.content, self.metadata)]
            )
            combined = _add_intercept(logits) @ self.combination
            return _to_list_array(_sigmoid(np.column_stack([combined, logits])))

        temp_col = temp_column_name()
        scores = make_arrow_udf(docs.sparkSession, predict_proba, "array<double>")(
            *_feature_input_columns()
        )
        quality = F.when(
            F.col("text").rlike(WORD_PATTERN), F.col(temp_col)[0]
        ).otherwise(0.0)
        output_columns = {
            "quality_score": quality,
            "kept": quality >= threshold,
            "content_score": F.col(temp_col)[1],
            "metadata_score": F.col(temp_col)[2],
        }
        return (
            docs.withColumn(temp_col, scores).withColumns(output_columns).drop(temp_col)
        )


def co_train(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityClassifier:
    """Train a quality classifier on documents with `text`, `source`, `lang` and `n_chars`.

    `labels` assigns a `quality` of 0 or 1 to a subset of `doc_id`s. Null labels are ignored,
    conflicts are resolved by majority vote, and ties are left unlabelled. With no labels, every
    document scores 0.5. If all labels have the same class, every document gets that class.
    """
    workspace = Workspace(docs.sparkSession)
    examples_df = workspace.store(_build_examples(docs, labels))
    features, targets = _collect_labelled_sample(examples_df, config.max_labelled)
    unlabelled_df = examples_df.filter(F.col("label").isNull()).select("features")

    fits = [_fit_view(features, targets, columns) for columns in _VIEW_SLICES]
    pseudo_label_counts = []
    for _ in range(config.rounds):
        pseudo_losses = _exchange_pseudo_labels(
            unlabelled_df, [view for view, _ in fits], config.confidence
        )
        pseudo_label_counts.append(
            tuple(pseudo_loss.count for pseudo_loss in pseudo_losses)
        )
        fits = [
            _fit_view(
                features,
                targets,
                columns,
                pseudo_loss.at_most(config.pseudo_weight * len(targets)),
            )
            for columns, pseudo_loss in zip(_VIEW_SLICES, pseudo_losses)
        ]
    workspace.release(examples_df)
    out_of_fold_design = _add_intercept(np.column_stack([logits for _, logits in fits]))
    stacking_weights = _fit_logistic_regression(
        out_of_fold_design, _smooth_targets(targets)
    )
    return QualityClassifier(
        fits[0][0], fits[1][0], stacking_weights, tuple(pseudo_label_counts)
    )


class _Lesson(NamedTuple):
    """Quadratic bound on the loss of `count` pseudo-labels: w' curvature w / 2 - pull' w."""

    count: int
    curvature: np.ndarray
    pull: np.ndarray

    def at_most(self, max_weight: float) -> "_Lesson":
        scale = min(1.0, max_weight / max(self.count, 1))
        return _Lesson(self.count, scale * self.curvature, scale * self.pull)


def _feature_input_columns() -> list[Column]:
    n_chars = F.coalesce(F.col("n_chars").cast("long"), F.lit(0))
    return [
        coalesce_empty("text"),
        coalesce_empty("source"),
        coalesce_empty("lang"),
        n_chars,
    ]


def _build_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `features`, `label` and a hash-based sampling key `draw` for documents with words."""
    features_udf = make_arrow_udf(
        docs.sparkSession,
        lambda *columns: _to_list_array(extract_features(*columns)),
        "array<float>",
    )
    sample_key = F.xxhash64("doc_id", "text") / 2.0**64 + 0.5
    features_df = docs.filter(F.col("text").rlike(WORD_PATTERN)).select(
        "doc_id",
        sample_key.alias("draw"),
        features_udf(*_feature_input_columns()).alias("features"),
    )
    votes_df = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("share")
    )
    majority_df = votes_df.filter(F.col("share") != 0.5).select(
        "doc_id", F.round("share").alias("label")
    )
    return skew_join(features_df, majority_df, "doc_id", "left").drop("doc_id")


def _collect_labelled_sample(
    examples_df: DataFrame, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the `sample_size` labelled examples with the smallest `draw`.

    A pre-filter limits the rows that tasks emit to about twice the sample size.
    """
    labelled_df = examples_df.filter(F.col("label").isNotNull())
    candidates_df = labelled_df.filter(
        F.col("draw") * labelled_df.count() <= 2 * sample_size + 100
    )
    sample = candidates_df.orderBy("draw").limit(sample_size).toArrow()
    return _to_matrix(sample["features"].combine_chunks()), sample["label"].to_numpy()


def _exchange_pseudo_labels(
    unlabelled_df: DataFrame, views: list[ViewClassifier], confidence: float
) -> list[_Lesson]:
    """Compute each view's pseudo-label loss from the other's confident predictions in one pass."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        # One accumulator per view: the Hessian rows, then the linear term, then the count.
        totals = [
            np.zeros((len(view.weights) + 2, len(view.weights))) for view in views
        ]
        for batch in batches:
            features = _to_matrix(batch["features"])
            for total, student, teacher in zip(totals, views, views[::-1]):
                teacher_logits = teacher.log_odds(features)
                is_confident = _sigmoid(np.abs(teacher_logits)) >= confidence
                design = student.design(features[is_confident])
                margin = np.maximum(np.abs(design @ student.weights), 1e-6)
                total[:-2] += (design.T * (np.tanh(margin / 2) / (2 * margin))) @ design
                total[-2] += np.sign(teacher_logits[is_confident]) / 2 @ design
                total[-1] += len(design)
        for view_idx, total in enumerate(totals):
            yield [np.full(total.size, view_idx), np.arange(total.size), total.ravel()]

    partial_sums_df = map_partitions(
        unlabelled_df, aggregate_partition, "view long, cell long, value double"
    )
    cell_sums = partial_sums_df.groupBy("view", "cell").agg(F.sum("value")).toArrow()
    view_indices, cell_indices, values = (
        column.to_numpy() for column in cell_sums.columns
    )
    pseudo_losses = []
    for view_idx, view in enumerate(views):
        total = np.zeros((len(view.weights) + 2, len(view.weights)))
        total.flat[cell_indices[view_indices == view_idx]] = values[
            view_indices == view_idx
        ]
        pseudo_losses.append(_Lesson(int(total[-1, 0]), total[:-2], total[-2]))
    return pseudo_losses


def _fit_view(
    features: np.ndarray,
    targets: np.ndarray,
    columns: slice,
    pseudo_loss: _Lesson | None = None,
) -> tuple[ViewClassifier, np.ndarray]:
    """Fit a view with cross-validated Platt scaling; return it and its out-of-fold log odds."""
    design = _add_intercept(features[:, columns])
    weights = _fit_logistic_regression(design, targets, pseudo_loss)
    margins = np.zeros(len(targets))
    folds = np.arange(len(targets)) % _NUM_FOLDS
    for fold in range(_NUM_FOLDS):
        is_train = folds != fold
        margins[~is_train] = design[~is_train] @ _fit_logistic_regression(
            design[is_train], targets[is_train], pseudo_loss, weights
        )
    calibration = _fit_logistic_regression(
        _add_intercept(margins), _smooth_targets(targets)
    )
    return (
        ViewClassifier(columns, weights, calibration),
        _add_intercept(margins) @ calibration,
    )


def _fit_logistic_regression(
    design: np.ndarray,
    targets: np.ndarray,
    pseudo_loss: _Lesson | None = None,
    initial_weights: np.ndarray | None = None,
) -> np.ndarray:
    """Minimise L2-regularised logistic loss plus `pseudo_loss` by Newton steps with halving."""
    num_weights = design.shape[1]
    quadratic_term = _L2_PENALTY * np.eye(num_weights) + (
        pseudo_loss.curvature if pseudo_loss else 0
    )
    linear_term = pseudo_loss.pull if pseudo_loss else np.zeros(num_weights)

    def compute_loss(weights: np.ndarray) -> float:
        margins = design @ weights
        labelled_loss = np.sum(np.logaddexp(0, margins) - targets * margins)
        return labelled_loss + weights @ (quadratic_term @ weights / 2 - linear_term)

    weights = np.zeros(num_weights) if initial_weights is None else initial_weights
    while True:
        probs = _sigmoid(design @ weights)
        current_loss = compute_loss(weights)
        gradient = design.T @ (probs - targets) + quadratic_term @ weights - linear_term
        step = np.linalg.solve(
            (design.T * (probs * (1 - probs))) @ design + quadratic_term, gradient
        )
        if not gradient @ step > 1e-6 * (1 + len(targets)):
            return weights
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step


def _smooth_targets(targets: np.ndarray) -> np.ndarray:
    """Apply Platt's label smoothing to avoid overconfidence on small or separable samples."""
    num_positive = targets.sum()
    return np.where(
        targets == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(targets) - num_positive + 2),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _add_intercept(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values))])


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, _NUM_FEATURES)
