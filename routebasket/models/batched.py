"""Batched least-squares steps for many models of one block, with a cost that scales with the number of purchases.

A grid search solves a few hundred thousand tiny systems per group, and the overhead of solving them individually
far exceeds the arithmetic. This module batches the systems of all models by size and vectorizes the elimination.
A customer or product with fewer purchases than factors uses the equivalent system with one unknown per purchase
(the Woodbury identity). The result is exact: the factors match those from ``blocks.normal_equations``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from routebasket.models.blocks import RIDGE

# Approximate limit on the cells in any working array, unless a single system needs more.
MAX_CELLS_PER_BATCH = 1 << 17
# Below this many systems, solving them individually is faster.
MIN_VECTORIZED_SYSTEMS = 40
# Up to this many factors and members per side, dense matrix multiplication is faster than sparse indexing.
DENSE_FACTORS = 16
DENSE_MEMBERS = 256


def _gaussian_eliminate(augmented: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """Solve augmented symmetric systems that are positive definite once ``diagonal`` is added to them.

    The systems are stacked along the last axis, so each step runs over long contiguous vectors. Only the upper
    triangles are read, and ``augmented`` is modified in place.
    """
    size, _, num_systems = augmented.shape
    pivots = augmented.reshape(-1, num_systems)[:: size + 2]
    pivots += diagonal.T
    for i in range(1, size):
        np.divide(
            augmented[i - 1, i:size], augmented[i - 1, i - 1], out=augmented[i:, i - 1]
        )
        augmented[i, i:] -= np.einsum("kb,kib->ib", augmented[i, :i], augmented[:i, i:])
    solutions = augmented[:, size] / pivots
    for i in range(size - 1, 0, -1):
        solutions[:i] -= augmented[i, :i] * solutions[i]
    return np.ascontiguousarray(solutions.T)


def _solve_symmetric(
    lhs: np.ndarray, diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    num_systems, size = rhs.shape
    if num_systems < MIN_VECTORIZED_SYSTEMS:
        return np.linalg.solve(
            lhs + diagonal[:, :, None] * np.eye(size), rhs[:, :, None]
        )[:, :, 0]
    augmented = np.empty((size, size + 1, num_systems))
    augmented[:, :size], augmented[:, size] = lhs.transpose(1, 2, 0), rhs.T
    return _gaussian_eliminate(augmented, diagonal)


class _PaddedBatch(NamedTuple):
    """Systems with similar rating counts, padded to a common width using a dummy partner with zero factors."""

    systems: np.ndarray
    partners: np.ndarray
    ratings: np.ndarray
    targets: np.ndarray

    def sums(self, fixed_factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the purchases' contributions to the left- and right-hand sides of each system."""
        partner_factors = fixed_factors.take(self.partners, axis=0)
        weighted = np.einsum("bnk,bn->bnk", partner_factors, self.ratings)
        return (
            weighted.transpose(0, 2, 1) @ partner_factors,
            (self.targets[:, None] @ partner_factors)[:, 0],
        )

    def solve_by_purchase(
        self, fixed_factors: np.ndarray, diagonal: np.ndarray
    ) -> np.ndarray:
        """Solve with the Woodbury identity, where each left-hand side is ``diagonal`` plus the purchase terms."""
        partner_factors = fixed_factors.take(self.partners.T, axis=0)
        scaled = (partner_factors * (1 / diagonal)).swapaxes(0, 1)
        weights = _solve_symmetric(
            scaled @ partner_factors.transpose(1, 2, 0),
            1 / self.ratings,
            self.targets / self.ratings,
        )
        return (weights[:, None] @ scaled)[:, 0]


def _group_batches(
    batches: Iterable[_PaddedBatch], max_systems: int
) -> Iterator[list[_PaddedBatch]]:
    """Yield chunks of consecutive batches with up to ``max_systems`` systems. A larger batch is yielded alone."""
    chunk, num_systems = [], 0
    for batch in batches:
        if chunk and num_systems + len(batch.systems) > max_systems:
            yield chunk
            chunk, num_systems = [], 0
        chunk.append(batch)
        num_systems += len(batch.systems)
    if chunk:
        yield chunk


def _stack_factors(factors: np.ndarray) -> np.ndarray:
    """Stack the factors of all models into one matrix and append a zero row for padding."""
    return np.concatenate(
        [factors.reshape(-1, factors.shape[2]), np.zeros((1, factors.shape[2]))]
    )


class AlsSide:
    """One side of a block's ALS problem (customers or products), with one linear system per member and model.

    Args:
        members, partners: each pair's index on this side and on the opposite side.
        shape: the number of members on this side and on the opposite side.
        ratings: indexed by model and pair.
        regularisations: one value per model.
    """

    def __init__(
        self,
        members: np.ndarray,
        partners: np.ndarray,
        shape: tuple[int, int],
        ratings: np.ndarray,
        regularisations: np.ndarray,
    ) -> None:
        self._cells = (members, partners)
        self._shape = shape
        self._ratings = ratings
        purchase_counts = np.array(
            [
                np.bincount(members[is_purchased], minlength=shape[0])
                for is_purchased in ratings > 0
            ]
        )
        self._penalties = (regularisations[:, None] * purchase_counts).reshape(-1, 1)
        self._matrices, self._bundles = (), []

    def _as_matrices(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the confidence by model, partner and member, and a copy with non-purchases set to 0."""
        ratings = np.zeros((len(self._ratings), *self._shape[::-1]))
        ratings[:, self._cells[1], self._cells[0]] = self._ratings
        confidence = 1 + ratings
        return confidence, confidence * (ratings > 0)

    def _as_bundles(self) -> list[_PaddedBatch]:
        (members, partners), shape = self._cells, self._shape
        order = np.argsort(members * shape[1] + partners)
        model_idx, sorted_idx = np.nonzero((self._ratings != 0).take(order, axis=1))
        pair_idx = order[sorted_idx]
        values = self._ratings[model_idx, pair_idx]
        counts = np.bincount(
            model_idx * shape[0] + members[pair_idx], minlength=len(self._penalties)
        )
        entries = (
            model_idx * shape[1] + partners[pair_idx],
            values,
            (1 + values) * (values > 0),
        )
        entries = [
            np.append(column, padding)
            for column, padding in zip(entries, (-1, 1, 0), strict=True)
        ]
        # Round widths up to 1, 3, 5, ..., 15, 19, 23 and so on to limit both the batch count and the padding.
        widths = counts | (1 << np.maximum(np.frexp(counts)[1] - 3, 1)) - 1
        offsets = np.cumsum(counts) - counts
        batches = []
        for width in np.unique(widths[counts > 0]):
            systems = np.flatnonzero((widths == width) & (counts > 0))
            positions = np.arange(width)
            entry_idx = np.where(
                positions < counts[systems, None],
                offsets[systems, None] + positions,
                -1,
            )
            batches.append(
                _PaddedBatch(systems, *(column[entry_idx] for column in entries))
            )
        return batches

    def _slices(self, rank: int) -> Iterator[_PaddedBatch]:
        self._bundles = self._bundles or self._as_bundles()
        for batch in self._bundles:
            num_systems, width = batch.partners.shape
            step = max(MAX_CELLS_PER_BATCH // (width * rank), 1)
            for start in range(0, num_systems, step):
                yield _PaddedBatch(*(field[start : start + step] for field in batch))

    def solve(self, fixed_factors: np.ndarray) -> np.ndarray:
        """Solve for this side's factors by model and member, given the other side's. Unrated members get zeros."""
        is_small = (
            fixed_factors.shape[2] <= DENSE_FACTORS
            and max(self._shape) <= DENSE_MEMBERS
        )
        return (
            self._solve_dense(fixed_factors)
            if is_small
            else self._solve_sparse(fixed_factors)
        )

    def _solve_dense(self, fixed_factors: np.ndarray) -> np.ndarray:
        (num_models, _, rank), num_members = fixed_factors.shape, self._shape[0]
        self._matrices = self._matrices or self._as_matrices()
        arrays = (
            np.ascontiguousarray(fixed_factors.transpose(0, 2, 1)),
            *self._matrices,
            self._penalties.reshape(num_models, -1),
        )
        num_chunks = min(
            -(-num_models * num_members * rank**2 // (2 * MAX_CELLS_PER_BATCH)),
            num_models,
        )
        solutions = []
        for partner_factors, confidence, targets, penalties in zip(
            *(np.array_split(x, num_chunks) for x in arrays), strict=True
        ):
            augmented = np.empty((rank, rank + 1, len(partner_factors), num_members))
            for i in range(rank):
                np.matmul(
                    partner_factors[:, i, None] * partner_factors[:, i:],
                    confidence,
                    out=augmented[i, i:rank].swapaxes(0, 1),
                )
            np.matmul(partner_factors, targets, out=augmented[:, rank].swapaxes(0, 1))
            solutions.append(
                _gaussian_eliminate(
                    augmented.reshape(rank, rank + 1, -1),
                    penalties.reshape(-1, 1) + RIDGE,
                )
            )
        return np.concatenate(solutions).reshape(num_models, num_members, rank)

    def _solve_sparse(self, fixed_factors: np.ndarray) -> np.ndarray:
        num_models, _, rank = fixed_factors.shape
        # In the eigenbasis of a model's Gram matrix, the term shared by all its systems is diagonal.
        eigenvalues, eigenvectors = np.linalg.eigh(
            fixed_factors.transpose(0, 2, 1) @ fixed_factors
        )
        diagonal = (
            np.repeat(np.maximum(eigenvalues, 0) + RIDGE, self._shape[0], axis=0)
            + self._penalties
        )
        rotated_factors = _stack_factors(fixed_factors @ eigenvectors)
        factors = np.zeros_like(diagonal)
        wide_batches = []
        for batch in self._slices(rank):
            if batch.partners.shape[1] < rank:
                factors[batch.systems] = batch.solve_by_purchase(
                    rotated_factors, diagonal[batch.systems]
                )
            else:
                wide_batches.append(batch)
        for chunk in _group_batches(wide_batches, MAX_CELLS_PER_BATCH // rank**2):
            batch_terms = (
                (batch.systems, *batch.sums(rotated_factors)) for batch in chunk
            )
            systems, lhs, rhs = map(np.concatenate, zip(*batch_terms, strict=True))
            factors[systems] = _solve_symmetric(lhs, diagonal[systems], rhs)
        return factors.reshape(num_models, -1, rank) @ eigenvectors.transpose(0, 2, 1)

    def equations(self, fixed_factors: np.ndarray) -> np.ndarray:
        """Build the ``normal_equations`` of each model."""
        num_models, _, rank = fixed_factors.shape
        equations = np.zeros((len(self._penalties), rank, rank + 1))
        partner_factors = _stack_factors(fixed_factors)
        for batch in self._slices(rank):
            equations[batch.systems, :, :rank], equations[batch.systems, :, rank] = (
                batch.sums(partner_factors)
            )
        equations[:, range(rank), range(rank)] += self._penalties
        equations = equations.reshape(num_models, -1, rank, rank + 1)
        equations[..., :rank] += (fixed_factors.transpose(0, 2, 1) @ fixed_factors)[
            :, None
        ]
        return equations
