"""Likelihood computations that each task runs on its partition of the training data.

A likelihood takes a design matrix, the outcomes and trial coefficients. It returns the total
loss with its gradient and Hessian, all of which can be summed across partitions.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa

Likelihood = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[float, np.ndarray, np.ndarray]
]


def poisson(design: np.ndarray, counts: np.ndarray, coefficients: np.ndarray):
    """Return the loss (half the deviance), gradient and Hessian of a log-link Poisson model."""
    log_mean = design @ coefficients
    mean = np.exp(log_mean)
    loss = np.sum(counts * (np.log(np.maximum(counts, 1)) - log_mean) - counts + mean)
    return loss, design.T @ (mean - counts), (design.T * mean) @ design


def multinomial(design: np.ndarray, choices: np.ndarray, coefficients: np.ndarray):
    """Return the loss, gradient and Hessian of a multinomial logit model.

    Choice 0 is the reference class with utility 0. Every other class has a block of coefficients.
    """
    weights = coefficients.reshape(-1, design.shape[1])
    utility = np.column_stack([np.zeros(len(design)), design @ weights.T])
    log_probs = utility - np.logaddexp.reduce(utility, axis=1, keepdims=True)
    one_hot = np.eye(utility.shape[1], dtype=bool)[choices.astype(int)]
    probs = np.exp(log_probs[:, 1:])
    class_indices = range(len(weights))
    hessian_blocks = [
        [
            (design.T * (probs[:, i] * ((i == j) - probs[:, j]))) @ design
            for j in class_indices
        ]
        for i in class_indices
    ]
    gradient = (probs - one_hot[:, 1:]).T @ design
    return -log_probs[one_hot].sum(), gradient.ravel(), np.block(hessian_blocks)


def compute_partition_sums(
    batches: Iterable[pa.RecordBatch],
    likelihood: Likelihood,
    trials: Mapping[int, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's row count, loss, gradient and Hessian per model, indexed by `slot`.

    The input columns are the list of model IDs that each row trains, the outcome, and then the
    features.
    """
    sums = {}
    for batch in batches:
        model_id_lists, outcome, *features = batch.columns
        design = np.column_stack(
            [np.ones(len(batch)), *(f.to_numpy() for f in features)]
        )
        outcomes = outcome.to_numpy()
        model_ids = model_id_lists.flatten().to_numpy()
        sort_order = np.argsort(model_ids, kind="stable")
        unique_ids, offsets = np.unique(model_ids[sort_order], return_index=True)
        rows_by_model = np.split(
            model_id_lists.value_parent_indices().to_numpy()[sort_order], offsets[1:]
        )
        for model_id, rows in zip(unique_ids.tolist(), rows_by_model):
            if model_id not in trials:
                continue
            with np.errstate(over="ignore", invalid="ignore"):
                loss, gradient, hessian = likelihood(
                    design[rows], outcomes[rows], trials[model_id]
                )
                packed = np.concatenate([[len(rows), loss], gradient, hessian.ravel()])
                sums[model_id] = sums.get(model_id, 0) + packed
    for model_id, values in sums.items():
        slots = np.arange(len(values))
        yield pa.record_batch(
            {"model": np.full_like(slots, model_id), "slot": slots, "value": values}
        )
