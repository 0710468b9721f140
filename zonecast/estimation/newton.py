"""Batched maximum likelihood estimation, with one pass over the data per Newton step.

Regions, folds and bootstrap replicates are all represented as model IDs assigned to each row, so
fitting many models takes as many passes as fitting one. Only the aggregated gradients and Hessians
are collected to the driver; their size depends on the number of terms, not the number of rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.errors import ConvergenceError
from zonecast.estimation import likelihoods
from zonecast.estimation.likelihoods import Likelihood, compute_partition_sums
from zonecast.functions.basics import column

# Pickle the likelihoods by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(likelihoods)

MAX_PASSES = 200

_NEGLIGIBLE_LOSS_PER_ROW = 1e-14
_COLLINEARITY_CUTOFF = 1e-12


@dataclass(frozen=True)
class Fit:
    """A model's coefficients (intercept first) and the statistics aggregated at those values."""

    coefficients: np.ndarray
    rows: int
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray

    @property
    def mean_deviance(self) -> float:
        """Return twice the mean loss per row."""
        return 2 * self.loss / self.rows


def examples(
    df: DataFrame, model_ids: Column, label: Column, terms: Sequence[str]
) -> DataFrame:
    """Project rows to the input schema of `fit`. `model_ids` lists an ID once per use of a row."""
    values = [value.cast("double") for value in (label, *map(column, terms))]
    value_cols = [value.alias(f"value{i}") for i, value in enumerate(values)]
    return df.select(model_ids.cast("array<int>").alias("models"), *value_cols)


def evaluate(
    training_df: DataFrame, likelihood: Likelihood, candidates: Mapping[int, np.ndarray]
) -> dict[int, Fit]:
    """Compute loss, gradient and Hessian in one pass for each candidate model that has rows."""
    if not candidates:
        return {}
    sums_df = (
        training_df.mapInArrow(
            lambda batches: compute_partition_sums(batches, likelihood, candidates),
            "model bigint, slot bigint, value double",
        )
        .groupBy("model", "slot")
        .agg(F.sum("value").alias("value"))
        .groupBy("model")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "value")))["value"])
    )
    fits = {}
    for model_id, values in sorted(sums_df.collect()):
        num_params = len(candidates[model_id])
        (row_count, loss), gradient, flat_hessian = np.split(
            values, [2, 2 + num_params]
        )
        hessian = flat_hessian.reshape(num_params, num_params)
        fits[model_id] = Fit(
            candidates[model_id], int(row_count), float(loss), gradient, hessian
        )
    return fits


def fit(
    training_df: DataFrame,
    likelihood: Likelihood,
    initial_coefficients: Mapping[int, np.ndarray],
    free_masks: Mapping[int, np.ndarray] | None = None,
    tolerance: float = 1e-10,
) -> dict[int, Fit]:
    """Fit every model that has rows, without regularisation. `training_df` should be materialized.

    `free_masks` selects the coefficients to optimise (all by default). A step that does not reduce
    the loss is halved. A model has converged when the predicted relative loss reduction of the
    next step is below `tolerance`. Raises `ConvergenceError` if any model has not converged
    within `MAX_PASSES`.
    """
    best_fits: dict[int, Fit] = {}
    candidates = dict(initial_coefficients)
    for _ in range(MAX_PASSES):
        results = evaluate(training_df, likelihood, candidates)
        candidates = {}
        for model_id, result in results.items():
            if model_id not in best_fits or result.loss < best_fits[model_id].loss:
                best_fits[model_id] = result
                step = _compute_newton_step(
                    result, free_masks[model_id] if free_masks else True
                )
            else:
                step = (result.coefficients - best_fits[model_id].coefficients) / 2
            current = best_fits[model_id]
            min_improvement = (
                tolerance * current.loss + _NEGLIGIBLE_LOSS_PER_ROW * current.rows
            )
            if -current.gradient @ step > min_improvement:
                candidates[model_id] = current.coefficients + step
        if not candidates:
            return best_fits
    raise ConvergenceError(
        f"{len(candidates)} models were still improving after {MAX_PASSES} passes"
    )


def _compute_newton_step(current: Fit, free_mask: np.ndarray | bool) -> np.ndarray:
    """Compute a Newton step, using scaling for unit invariance and `pinv` for collinear terms."""
    diagonal = np.diag(current.hessian)
    active_mask = free_mask & (diagonal > 0)
    scale = np.where(active_mask, 1 / np.sqrt(np.where(active_mask, diagonal, 1)), 0)
    scaled_hessian = scale[:, None] * current.hessian * scale
    inverse = np.linalg.pinv(scaled_hessian, _COLLINEARITY_CUTOFF, hermitian=True)
    return -scale * (inverse @ (scale * current.gradient))
