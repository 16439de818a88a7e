"""Biproportional fitting: scale the rows and columns of many small matrices to match target marginals."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from yearloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_TOLERANCE = 1e-12
_MAX_ITERATIONS = 500


def balance_matrix(cells: Column, row_weights: Column, column_sums: Column) -> Column:
    """Scale ``cells``, a flat row-major array of positive values, by one factor per row and one per column.

    The result matches ``column_sums`` and has row sums proportional to ``row_weights``. All matrices in a
    DataFrame must have the same shape. The solver is vectorised over each Arrow batch.
    """
    return arrow_udf(_balance_batch, "array<double>")(cells, row_weights, column_sums)


def _balance_batch(
    cells: pa.Array, row_weights: pa.Array, column_sums: pa.Array
) -> pa.Array:
    flat_cells, weights, column_targets = (
        list_array.flatten().to_numpy().reshape(len(cells), -1)
        for list_array in (cells, row_weights, column_sums)
    )
    row_targets = weights * (column_targets.sum(axis=1) / weights.sum(axis=1))[:, None]
    fitted = _fit_marginals(
        flat_cells.reshape(*row_targets.shape, -1), row_targets, column_targets
    )
    return pa.ListArray.from_arrays(
        np.arange(len(cells) + 1) * flat_cells.shape[1], fitted.ravel()
    )


def _fit_marginals(
    matrices: np.ndarray, row_targets: np.ndarray, column_targets: np.ndarray
) -> np.ndarray:
    """Fit the marginals using damped Newton steps on the log column factors, rescaling the rows after each step.

    Iterative proportional fitting converges to the same result, but takes millions of iterations when a matrix is
    nearly block diagonal. The column with the largest target is held fixed, since the others determine it.
    """
    identity = np.eye(column_targets.shape[1])
    is_free = identity[column_targets.argmax(axis=1)] == 0
    for _ in range(_MAX_ITERATIONS):
        row_shares = matrices / matrices.sum(axis=2, keepdims=True)
        matrices = row_shares * row_targets[:, :, None]
        residuals = np.where(is_free, 1 - matrices.sum(axis=1) / column_targets, 0)
        unconverged = np.abs(residuals).max(axis=1, keepdims=True) > _TOLERANCE
        if not unconverged.any():
            return matrices
        coupling = (
            np.einsum("nrs,nrt->nst", matrices, row_shares)
            * (1 - identity)
            / column_targets[:, :, None]
        )
        jacobian = (
            identity * (coupling.sum(axis=2, keepdims=True) * (1 + 1e-15) + 1e-300)
            - coupling
        )
        step = np.linalg.solve(
            np.where(is_free[:, :, None], jacobian, identity), residuals[:, :, None]
        )[:, :, 0]
        step_range = np.maximum(np.ptp(step, axis=1, keepdims=True), 1e-300)
        matrices = (
            matrices
            * np.exp(unconverged * step * np.log1p(step_range) / step_range)[:, None, :]
        )
    raise ArithmeticError("the matrices could not be balanced")
