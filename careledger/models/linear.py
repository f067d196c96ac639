"""Multinomial logistic regression, with losses and gradients aggregated by Spark over row batches.

Categorical features stay index-encoded, so no one-hot vectors are materialized and nothing is cached. The coefficient
matrix has one row per class, and one column per numeric feature and level indicator, followed by the intercept.
"""

from __future__ import annotations

import math
import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark import RDD, cloudpickle

from careledger.models.batches import sum_partials

_MAX_ITERATIONS = 2000
_LBFGS_HISTORY_SIZE = 20
_CELLS_PER_BUNDLE = 2048
# The fit has converged when a step's expected loss decrease falls below this fraction of the initial loss.
_TOLERANCE = 1e-14


@dataclass(frozen=True)
class DesignSpec:
    """Design matrix layout (`numbers` numeric features, then categorical features) and class weights for the loss."""

    numbers: int
    level_sizes: Sequence[int]
    weights: np.ndarray

    @property
    def width(self) -> int:
        return self.numbers + sum(size - 1 for size in self.level_sizes) + 1

    def indicators(self) -> Iterator[tuple[int, slice]]:
        """Yield each categorical feature's index and indicator columns. The last level is dropped."""
        start = self.numbers
        for index, size in enumerate(self.level_sizes, start=self.numbers):
            yield index, slice(start, start + size - 1)
            start += size - 1

    @cached_property
    def _bundles(self) -> list[list[tuple[int, int, slice]]]:
        """Bundles of consecutive categorical features with low joint cardinality, as (index, size, columns) tuples.

        Bundling needs one lookup and one count per record for each bundle instead of for each feature.
        """
        bundles: list[list[tuple[int, int, slice]]] = []
        for (index, columns), size in zip(self.indicators(), self.level_sizes):
            if (
                not bundles
                or math.prod(num_levels for _, num_levels, _ in bundles[-1]) * size
                > _CELLS_PER_BUNDLE
            ):
                bundles.append([])
            bundles[-1].append((index, size, columns))
        return bundles

    def _cells(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """For each bundle, yield every record's cell ID: the flat index of its combination of levels."""
        for bundle in self._bundles:
            cell_ids = np.zeros(codes.shape[1])
            for index, size, _ in bundle:
                cell_ids *= size
                cell_ids += codes[index]
            yield cell_ids.astype(np.intp)

    def _column_sums(
        self,
        codes: np.ndarray,
        bundle_cell_ids: Iterable[np.ndarray],
        values: np.ndarray,
    ) -> np.ndarray:
        """Compute the dot product of each row of `values` with every design matrix column."""
        sums = np.empty((len(values), self.width))
        sums[:, : self.numbers], sums[:, -1] = values @ codes[
            : self.numbers
        ].T, values.sum(axis=1)
        for bundle, cell_ids in zip(self._bundles, bundle_cell_ids):
            num_cells = math.prod(size for _, size, _ in bundle)
            by_cell = np.array(
                [np.bincount(cell_ids, row, num_cells) for row in values]
            )
            for _, size, columns in bundle:
                by_level = by_cell.reshape(len(values), size, -1)
                sums[:, columns], by_cell = by_level[:, :-1].sum(axis=2), by_level.sum(
                    axis=1
                )
        return sums

    def products(
        self, dense_mask: np.ndarray, batch: tuple
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted Gram matrix of the columns in `dense_mask` and the weighted sum of every column."""
        codes = batch[0]
        sample_weight = self.weights.take(batch[1])
        one_hot = (
            codes[index] == np.flatnonzero(dense_mask[columns])[:, None]
            for index, columns in self.indicators()
        )
        scaled = np.vstack(
            [codes[: self.numbers], *one_hot, np.ones(len(sample_weight))]
        ) * np.sqrt(sample_weight)
        return (
            scaled @ scaled.T,
            self._column_sums(codes, self._cells(codes), sample_weight[None])[0],
        )

    def loss_and_gradient(
        self, coefficients: np.ndarray, batch: tuple
    ) -> tuple[float, np.ndarray]:
        codes, labels, *_ = batch
        margins = (
            coefficients[:, : self.numbers] @ codes[: self.numbers]
            + coefficients[:, -1:]
        )
        bundle_cell_ids = list(self._cells(codes))
        for bundle, cell_ids in zip(self._bundles, bundle_cell_ids):
            effects = np.zeros((len(margins), 1))
            for _, size, columns in reversed(bundle):
                by_level = effects[:, None].repeat(size, axis=1)
                by_level[:, :-1] += coefficients[:, columns, None]
                effects = by_level.reshape(len(margins), -1)
            margins += effects.take(cell_ids, axis=1)
        margins -= margins.max(axis=0)
        odds = np.exp(margins)
        sample_weight = self.weights.take(labels)
        targets = labels == np.arange(len(margins))[:, None]
        normalizer = odds.sum(axis=0)
        loss = sample_weight @ (np.log(normalizer) - (margins * targets).sum(axis=0))
        return loss, self._column_sums(
            codes, bundle_cell_ids, (odds / normalizer - targets) * sample_weight
        )


def _build_preconditioner(
    batches: RDD, design: DesignSpec, max_dense_levels: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that multiplies a gradient by an approximate inverse of the Hessian at zero.

    The numeric features and the most frequent levels of each categorical feature are strongly correlated, which would
    cost hundreds of passes, so they are scaled along their principal axes. The remaining levels use diagonal scaling.
    """
    dense_mask = np.ones(design.width, bool)
    for _, columns in design.indicators():
        dense_mask[columns][max_dense_levels:] = False
    gram, sums = (
        total / len(design.weights)
        for total in sum_partials(batches.map(partial(design.products, dense_mask)))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram + np.diag(np.append(np.ones(len(gram) - 1), 0))
    )

    def precondition(gradient: np.ndarray) -> np.ndarray:
        step = np.empty_like(gradient)
        step[:, dense_mask] = (
            gradient[:, dense_mask] @ eigenvectors / eigenvalues @ eigenvectors.T
        )
        step[:, ~dense_mask] = gradient[:, ~dense_mask] / (sums[~dense_mask] + 1)
        return step - step.mean(axis=0)

    return precondition


def _lbfgs_direction(
    gradient: np.ndarray,
    history: Sequence[tuple],
    precondition: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute the L-BFGS search direction by two-loop recursion over past (step, gradient change) pairs."""
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, gradient_delta))
        direction -= alphas[-1] * gradient_delta
    direction = precondition(direction)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - np.vdot(gradient_delta, direction) / np.vdot(step, gradient_delta)
        ) * step
    return direction


def fit_coefficients(
    batches: RDD, design: DesignSpec, max_dense_levels: int
) -> np.ndarray:
    """Minimize the weighted log loss plus an L2 penalty of half the squared coefficients, excluding the intercepts.

    Each batch is a tuple starting with encoded features and class indices. Every iteration reads all batches.
    """
    precondition = _build_preconditioner(batches, design, max_dense_levels)
    l2_mask = np.arange(design.width) < design.width - 1

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = sum_partials(
            batches.map(partial(design.loss_and_gradient, coefficients))
        )
        return (
            loss + np.sum(coefficients**2 * l2_mask) / 2,
            gradient + coefficients * l2_mask,
        )

    solution = np.zeros((len(design.weights), design.width))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(solution)
    step = precondition(-gradient)
    min_decrease = _TOLERANCE * loss
    for _ in range(_MAX_ITERATIONS):
        if (expected_decrease := -np.vdot(gradient, step)) <= min_decrease:
            return solution + step
        new_loss, new_gradient = objective(solution + step)
        if new_loss <= loss - 1e-4 * expected_decrease:
            if np.vdot(step, new_gradient - gradient) > 0:
                history.append((step, new_gradient - gradient))
            solution, loss, gradient = solution + step, new_loss, new_gradient
            step = _lbfgs_direction(gradient, history, precondition)
        else:
            step = step / 2
    return solution


# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
