"""The matrix arithmetic that a task applies to one bounded block of a group's customers."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

# Keeps the equations of a customer or product without any purchase solvable; its factors come out as 0.
RIDGE = 1e-9


class Block:
    """The pairs of some customers of a group, laid out as matrices over the group's ascending ``skus``."""

    def __init__(self, pairs: pa.Table, skus: np.ndarray) -> None:
        self.skus = skus
        self.customers, rows = np.unique(
            pairs["customer_code"].to_numpy(), return_inverse=True
        )
        self.cells = (rows, np.searchsorted(skus, pairs["sku"].to_numpy()))
        self._pairs = pairs

    def values(self, column: str) -> np.ndarray:
        """A column's values in the order of ``cells``."""
        return self._pairs[column].to_numpy()

    def matrix(self, column: str) -> np.ndarray:
        """A column's values by customer and product, 0 where there is no pair."""
        values = np.zeros((len(self.customers), len(self.skus)))
        values[self.cells] = self.values(column)
        return values


def normal_equations(
    ratings: np.ndarray, fixed: np.ndarray, regularisation: float
) -> np.ndarray:
    """For each row of ``ratings``, the augmented least-squares system against the columns' ``fixed`` factors.

    Every term is a sum over the columns, so systems built from disjoint sets of columns add up.
    """
    rank = fixed.shape[1]
    confidence, bought = 1 + ratings, ratings > 0
    outer = (fixed[:, :, None] * fixed[:, None, :]).reshape(len(fixed), rank * rank)
    left = (confidence @ outer).reshape(len(ratings), rank, rank)
    left[:, range(rank), range(rank)] += regularisation * bought.sum(
        axis=1, keepdims=True
    )
    return np.dstack([left, (confidence * bought) @ fixed])


def solve(equations: np.ndarray) -> np.ndarray:
    left = equations[:, :, :-1]
    right = equations[:, :, -1:]
    return np.linalg.solve(left + RIDGE * np.eye(left.shape[1]), right)[:, :, 0]


def _upper_triangle_indices(rank: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells that determine an augmented symmetric system, and which of them each of its cells equals."""
    rows, columns = np.indices((rank, rank + 1))
    kept, source = np.unique(
        np.minimum(rows, columns) * (rank + 1) + np.maximum(rows, columns),
        return_inverse=True,
    )
    return kept, source.reshape(rank, rank + 1)


def halve(equations: np.ndarray) -> np.ndarray:
    """Each system as one row of ``rank * (rank + 3) / 2`` values, without those that symmetry repeats."""
    return equations.reshape(len(equations), -1).take(
        _upper_triangle_indices(equations.shape[1])[0], axis=1
    )


def solve_halved(halves: np.ndarray, rank: int) -> np.ndarray:
    return solve(halves.take(_upper_triangle_indices(rank)[1], axis=1))


def argsort_descending(scores: np.ndarray) -> np.ndarray:
    """Each row's column numbers by score descending, ties in column order."""
    return np.argsort(-scores, axis=1, kind="stable")


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return (
        lists.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(lists), -1)
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def with_group_key(group: str, key: pa.Scalar, columns: Mapping) -> pa.Table:
    """A task's result: these columns, with the group's key in front."""
    table = pa.table(columns)
    return table.add_column(0, group, pa.repeat(key, table.num_rows))
