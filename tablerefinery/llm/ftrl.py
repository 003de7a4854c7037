"""Sparse multinomial logistic regression using FTRL-Proximal (McMahan et al., 2013), with temperature scaling."""

from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np

from tablerefinery.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)


class SparseRows(NamedTuple):
    """A CSR matrix: the `columns` and `values` of the non-zero entries, with row offsets in `bounds`."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def stack_rows(matrices: list[SparseRows]) -> SparseRows:
    """Stack sparse matrices vertically, in order."""
    columns, values, row_offsets = zip(*matrices)
    lengths = np.concatenate([np.diff(offsets) for offsets in row_offsets])
    return SparseRows(
        np.concatenate(columns), np.concatenate(values), lengths_to_offsets(lengths)
    )


def take_rows(rows: SparseRows, indices: np.ndarray) -> SparseRows:
    """Select the rows at the given indices."""
    lengths = rows.bounds[indices + 1] - rows.bounds[indices]
    entry_idx = concat_ranges(rows.bounds[indices], lengths)
    return SparseRows(
        rows.columns[entry_idx], rows.values[entry_idx], lengths_to_offsets(lengths)
    )


def compute_logits(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Compute logits with one column per class, given `weights` with one row per class."""
    columns = features.columns.astype(np.intp)
    return np.column_stack(
        [
            segment_sums(coefs[columns] * features.values, features.bounds)
            for coefs in weights
        ]
    )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Return the class log probabilities for each row."""
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal hyperparameters.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`, and `l1` and `l2`
    are the regularization strengths. Training runs for `epochs` epochs, or more if needed to reach `min_steps`.
    """

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    batch_rows: int = 32
    epochs: int = 2
    min_steps: int = 300


def fit_weights(
    features: SparseRows,
    labels: np.ndarray,
    shape: tuple[int, int],
    params: FtrlParams = FtrlParams(),
) -> np.ndarray:
    """Fit a weight matrix of `shape` (classes, features). L1 regularization leaves most weights at exactly zero."""
    linear_acc = np.zeros(shape, np.float32)
    squared_acc = np.zeros(shape, np.float32)

    def compute_weights(linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(linear_acc, -params.l1, params.l1) - linear_acc
        return soft_thresholded / (
            (params.beta + np.sqrt(squared_acc)) / params.alpha + params.l2
        )

    rng = np.random.default_rng(0)
    steps_per_epoch = ceil(len(labels) / params.batch_rows)
    for _ in range(max(params.epochs, ceil(params.min_steps / steps_per_epoch))):
        for batch_idx in np.array_split(rng.permutation(len(labels)), steps_per_epoch):
            batch = take_rows(features, batch_idx)
            active_idx, columns = np.unique(batch.columns, return_inverse=True)
            old_squared = squared_acc[:, active_idx]
            weights = compute_weights(linear_acc[:, active_idx], old_squared)
            errors = np.exp(
                log_softmax(compute_logits(batch._replace(columns=columns), weights))
            )
            errors[np.arange(len(batch_idx)), labels[batch_idx]] -= 1
            row_idx = parent_indices(batch.bounds)
            gradient = np.array(
                [
                    np.bincount(columns, error[row_idx] * batch.values, len(active_idx))
                    for error in errors.T
                ]
            )
            new_squared = squared_acc[:, active_idx] = old_squared + gradient**2
            linear_acc[:, active_idx] += (
                gradient
                - (np.sqrt(new_squared) - np.sqrt(old_squared)) / params.alpha * weights
            )
    return compute_weights(linear_acc, squared_acc)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that maximizes the likelihood of held-out rows, or 1 if there are none.

    Targets are smoothed as in Platt scaling; otherwise, all-correct predictions would drive the temperature to zero.
    """
    num_rows, num_classes = logits.shape
    if not num_rows:
        return 1.0
    targets = (num_rows * np.eye(num_classes)[labels] + 1) / (num_rows + num_classes)
    temperatures = np.geomspace(0.05, 20, 121)
    return float(
        max(
            temperatures,
            key=lambda temperature: (targets * log_softmax(logits / temperature)).sum(),
        )
    )
