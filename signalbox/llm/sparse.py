"""Sparse matrices of hashed text features, and utilities for fitting linear models on them."""

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

import numpy as np

_HASH_MULTIPLIER = 0xD6E8FEB86659FD93
_ENTRIES_PER_BATCH = 2**19
_LBFGS_HISTORY_SIZE = 40


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    n_rows: int
    n_columns: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def with_values(self, values: np.ndarray) -> "SparseRows":
        """Return a matrix with the same sparsity pattern and new values."""
        return replace(self, values=values.astype(np.float32, copy=False))

    def normalised(self) -> "SparseRows":
        """Return the matrix with each row scaled to unit L2 norm."""
        squared_norms = np.bincount(self.rows, np.square(self.values, dtype=float))
        return self.with_values(self.values / np.sqrt(squared_norms)[self.rows])

    def only(self, columns: np.ndarray) -> "SparseRows":
        """Select ``columns`` in the given order."""
        column_map = np.full(self.n_columns, -1, np.int32)
        column_map[columns] = np.arange(len(columns))
        selected = np.flatnonzero((column_map >= 0)[self.columns])
        rows = self.rows[selected].astype(np.intp)
        new_columns = column_map[self.columns[selected]].astype(np.intp)
        return SparseRows(
            self.n_rows,
            len(columns),
            rows,
            new_columns,
            self.values[selected].astype(float),
        )

    def beside(self, dense: np.ndarray) -> "SparseRows":
        """Return the matrix with the columns of ``dense`` appended."""
        new_rows, new_columns = np.nonzero(dense)
        rows = np.concatenate([self.rows, new_rows])
        columns = np.concatenate([self.columns, new_columns + self.n_columns])
        values = np.concatenate([self.values, dense[new_rows, new_columns]])
        order = np.argsort(rows, kind="stable")
        n_columns = self.n_columns + dense.shape[1]
        return SparseRows(
            self.n_rows, n_columns, rows[order], columns[order], values[order]
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector or matrix whose first dimension is ``n_columns``."""
        if weights.ndim == 1:
            return np.bincount(
                self.rows, self.values * weights[self.columns], self.n_rows
            )
        row_offsets = np.searchsorted(self.rows, np.arange(self.n_rows + 1))
        product = np.zeros((self.n_rows, weights.shape[1]))
        for row, entries in enumerate(map(slice, row_offsets, row_offsets[1:])):
            product[row] = self.values[entries] @ weights.take(
                self.columns[entries], axis=0
            )
        return product

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return the row-weighted sum of ``values ** power`` for each column."""
        sums = np.zeros(self.n_columns)
        for start in range(0, len(self.values), _ENTRIES_PER_BATCH):
            batch = slice(start, start + _ENTRIES_PER_BATCH)
            terms = self.values[batch] ** power * row_weights[self.rows[batch]]
            sums += np.bincount(self.columns[batch], terms, self.n_columns)
        return sums


def hash_to_flat_indices(rows: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to flat indices in a matrix with ``2**bits`` columns and under 2**32 elements."""
    return rows.astype(np.uint32) << bits | (
        hashes * _HASH_MULTIPLIER >> (64 - bits)
    ).astype(np.uint32)


def build_count_matrix(
    index_batches: Iterable[np.ndarray], n_rows: int, bits: int
) -> SparseRows:
    """Build a matrix of occurrence counts from batches of ``hash_to_flat_indices`` output."""
    indices, counts = np.zeros(0, np.uint32), np.zeros(0)
    for batch in index_batches:
        new_indices, new_counts = np.unique(batch, return_counts=True)
        if len(indices):
            new_indices, inverse = np.unique(
                np.concatenate([indices, new_indices]), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
        indices, counts = new_indices, new_counts
    rows, columns = (
        coords.astype(np.intp) for coords in (indices >> bits, indices & (2**bits - 1))
    )
    return SparseRows(n_rows, 2**bits, rows, columns, counts.astype(np.float32))


def stack_rows(matrices: list[SparseRows]) -> SparseRows:
    """Stack sparse matrices vertically."""
    row_offsets = np.cumsum([0, *(matrix.n_rows for matrix in matrices)])
    return SparseRows(
        int(row_offsets[-1]),
        matrices[0].n_columns,
        np.concatenate(
            [matrix.rows + offset for matrix, offset in zip(matrices, row_offsets)]
        ),
        np.concatenate([matrix.columns for matrix in matrices]),
        np.concatenate([matrix.values for matrix in matrices]),
    )


def select_correlated_features(
    features: SparseRows, targets: np.ndarray, row_mask: np.ndarray, max_features: int
) -> np.ndarray:
    """Select up to ``max_features`` columns most correlated with ``targets`` within ``row_mask``."""
    n_samples = max(row_mask.sum(), 1)
    variance = (
        features.column_sums(row_mask, 2)
        - features.column_sums(row_mask) ** 2 / n_samples
    )
    covariance = features.column_sums(
        (targets - targets[row_mask].sum() / n_samples) * row_mask
    )
    non_constant = np.flatnonzero(variance > 1e-9)
    scores = covariance[non_constant] ** 2 / variance[non_constant]
    return np.sort(non_constant[np.argsort(-scores, kind="stable")[:max_features]])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    hessian_diagonal: np.ndarray,
    tolerance: float = 1e-5,
    max_iterations: int = 500,
) -> np.ndarray:
    """Find the parameters that minimise a smooth function using L-BFGS, starting from zero.

    ``objective`` returns the loss and its gradient. ``hessian_diagonal`` estimates each parameter's
    second derivative, up to a common factor. The search stops when the relative improvement in
    loss falls below ``tolerance``.
    """
    params = np.zeros(len(hessian_diagonal))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, hessian_diagonal, history)
        new_loss, new_gradient = objective(params + step)
        while new_loss > loss + 1e-4 * (gradient @ step):
            step /= 2
            new_loss, new_gradient = objective(params + step)
        if loss - new_loss <= tolerance * loss + 1e-12:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, hessian_diagonal: np.ndarray, history: deque
) -> np.ndarray:
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    result /= hessian_diagonal
    if history:
        step, grad_delta = history[-1]
        result *= step @ grad_delta / (grad_delta @ (grad_delta / hessian_diagonal))
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_delta @ result / (step @ grad_delta)) * step
    return result
