"""Multiclass gradient-boosted trees, trained on histograms that Spark aggregates over blocks of rows.

The algorithm matches Spark ML's `GBTClassifier`, applied one-vs-rest. That estimator caches several objects per row
and class, and makes four passes per tree and class. Here each row is cached once, as one byte per feature and one
margin per class, and each pass covers all classes. Tasks return only the histograms.

Models trained on different feature subsets share these passes, and share histograms while their trees are identical.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import islice

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle

from careledger.models.batches import sum_partials
from careledger.models.scorers import (
    NUM_INTERNAL_NODES,
    TREE_DEPTH,
    BoostedScore,
    Split,
    Tree,
)

LEARNING_RATE = 0.05
MIN_LEAF_ROWS = 100
# Maximum bins per numeric feature. Independent of categorical cardinality, as each level is its own split candidate.
BINS = 32
# Sample size for computing bin edges, as in Spark ML. Splits and leaf values are computed from all rows.
EDGE_ROWS = 10_000
EARLY_STOP_TOLERANCE = 1e-4

_UPPER_NODES = NUM_INTERNAL_NODES // 2
_BOTTOM_NODES = NUM_INTERNAL_NODES - _UPPER_NODES
_BINS_PER_BUNDLE = 2048
_BATCHES_PER_BLOCK = 4
_FIRST_TREES_PER_CACHE = 3
_TREES_PER_CACHE = 12
# Floating-point error alone can produce gains this small, and this relative difference between equal gains.
_MIN_SPLIT_GAIN = 1e-17
_TIE_TOLERANCE = 1e-9

Block = tuple[bool, np.ndarray, np.ndarray, np.ndarray]
"""A block of records: held-out flag, bin indices per feature, class indices and margin matrix."""


def compute_bin_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values that define at most `BINS` bins of roughly equal weight."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(unique_values) <= BINS:
        return midpoints
    cumulative_weights = np.bincount(inverse, weights).cumsum().tolist()
    edges = []
    for midpoint, weight_before, weight_after in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        target = cumulative_weights[-1] / BINS * (len(edges) + 1)
        if abs(weight_before - target) < abs(weight_after - target):
            edges.append(midpoint)
    return np.array(edges)


class _Binning:
    """Bins numeric features by `edges` and assigns each categorical level its own bin.

    Adjacent features with few bins are bundled into a joint histogram, which avoids most per-record updates.
    """

    def __init__(self, edges: list[np.ndarray], level_sizes: Sequence[int]) -> None:
        self.edges = edges
        self.sizes = [
            *(len(feature_edges) + 1 for feature_edges in edges),
            *level_sizes,
        ]
        self.bundles: list[dict[int, int]] = []
        for index, size in enumerate(self.sizes):
            if (
                not self.bundles
                or math.prod(self.bundles[-1].values()) * size > _BINS_PER_BUNDLE
            ):
                self.bundles.append({})
            self.bundles[-1][index] = size

    def bins(self, codes: np.ndarray) -> np.ndarray:
        numeric_bins = [
            edges.searchsorted(values) for edges, values in zip(self.edges, codes)
        ]
        return np.vstack([*numeric_bins, codes[len(numeric_bins) :]]).astype(
            np.min_scalar_type(max(self.sizes))
        )

    def cells(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each record's cell index in the joint histogram, one array per bundle."""
        for bundle in self.bundles:
            cells = np.zeros(bins.shape[1], np.uint32)
            for index, size in bundle.items():
                cells *= size
                cells += bins[index]
            yield cells

    def candidates(self) -> list[Split]:
        """Return all candidate splits, expressed in bin indices."""
        return [
            (
                Split(index, threshold=bin_index)
                if index < len(self.edges)
                else Split(index, level=bin_index)
            )
            for index, size in enumerate(self.sizes)
            for bin_index in range(size - 1)
        ]

    def right_sides(self, histograms: Sequence[np.ndarray]) -> np.ndarray:
        """Reduce the bundles' (cell, group) histograms to right-child sums per candidate, followed by the totals."""
        right_sums = []
        for bundle, histogram in zip(self.bundles, histograms):
            outer_size = 1
            for index, size in bundle.items():
                by_bin = (
                    histogram.reshape(outer_size, size, -1, histogram.shape[1])
                    .sum(axis=0)
                    .sum(axis=1)
                )
                right_sums.append(
                    by_bin[:0:-1].cumsum(axis=0)[::-1]
                    if index < len(self.edges)
                    else by_bin[:-1]
                )
                outer_size *= size
        return np.vstack([*right_sums, histograms[0].sum(axis=0)])

    def on_codes(self, tree: Tree) -> Tree:
        """Convert the tree's thresholds from bin indices to encoded feature values."""

        def convert_split(split: Split) -> Split:
            is_numeric = split.level is None
            return (
                Split(split.input, float(self.edges[split.input][split.threshold]))
                if is_numeric
                else split
            )

        return replace(
            tree, splits=[split and convert_split(split) for split in tree.splits]
        )


def _iter_binned_blocks(binning: _Binning, batches: Iterable[tuple]) -> Iterator[Block]:
    binned = (
        (binning.bins(codes), labels, held_out)
        for codes, labels, held_out, _ in batches
    )
    while chunk := list(islice(binned, _BATCHES_PER_BLOCK)):
        bins, labels, held_out = map(np.hstack, zip(*chunk))
        for flag in np.unique(held_out):
            indices = np.flatnonzero(held_out == flag)
            yield bool(flag), bins.take(indices, axis=1), labels[indices], np.zeros(
                (1, len(indices))
            )


def _update_margins(lines: Sequence[tuple[int, BoostedScore]], block: Block) -> Block:
    """Return the block with one updated margin row per (cached row index, uncached trees) pair in `lines`."""
    held_out, bins, labels, margins = block
    return (
        held_out,
        bins,
        labels,
        np.stack([margins[row] + uncached.margin(bins) for row, uncached in lines]),
    )


def _compute_partition_histograms(
    binning: _Binning,
    weights: np.ndarray,
    work: Sequence[tuple[int, int, BoostedScore, Tree]],
    blocks: Iterable[Block],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Aggregate a partition for each (class index, margin row, uncached trees, routing tree) in `work`.

    Yields count, weight and weighted residual per bottom node and `right_sides` entry, plus held-out loss and weight.
    """
    num_groups = _BOTTOM_NODES * len(weights)
    sizes = [math.prod(bundle.values()) * num_groups for bundle in binning.bundles]
    # The real part sums residuals and the imaginary part counts rows, so one update does both.
    histograms = [[np.zeros(size, complex) for size in sizes] for _ in work]
    losses = np.zeros((len(work), 2))
    for held_out, bins, labels, margins in blocks:
        offsets = (
            []
            if held_out
            else [(cells * num_groups).astype(np.intp) for cells in binning.cells(bins)]
        )
        for (label, row, uncached, routing_tree), bundle_histograms, loss in zip(
            work, histograms, losses
        ):
            margin = margins[row] + uncached.margin(bins)
            is_positive = labels == label
            if held_out:
                weight = weights.take(labels)
                loss += (
                    2 * weight @ (np.log1p(np.exp(margin)) - is_positive * margin),
                    weight.sum(),
                )
                continue
            group = (
                routing_tree.value_by_pattern().take(routing_tree.patterns(bins))
                * len(weights)
                + labels
            )
            update = is_positive - 1 / (1 + np.exp(-margin)) + 1j
            for histogram, offset in zip(bundle_histograms, offsets):
                np.add.at(histogram, offset + group, update)
    sums = np.array(
        [
            binning.right_sides([hist.reshape(-1, num_groups) for hist in hists])
            for hists in histograms
        ]
    )
    sums = sums.reshape(len(work), -1, _BOTTOM_NODES, len(weights)).swapaxes(1, 2)
    yield np.stack(
        [sums.imag.sum(axis=-1), sums.imag @ weights, sums.real @ weights], axis=2
    ), losses


def _find_best_split(candidate_mask: np.ndarray, stats: np.ndarray) -> int | None:
    """Return the index of the eligible split that most reduces residual variance, if any. Ties go to the first."""
    right = stats[:, :-1]
    left = stats[:, -1:] - stats[:, :-1]
    eligible = np.flatnonzero(
        candidate_mask & (np.minimum(left[0], right[0]) >= MIN_LEAF_ROWS)
    )
    (_, left_weight, left_sum), (_, right_weight, right_sum) = (
        left[:, eligible],
        right[:, eligible],
    )
    gains = (
        left_weight
        * right_weight
        * ((left_sum / left_weight - right_sum / right_weight) / stats[1, -1]) ** 2
    )
    max_gain = gains.max(initial=0)
    return (
        int(eligible[np.argmax(gains >= max_gain * (1 - _TIE_TOLERANCE))])
        if max_gain > _MIN_SPLIT_GAIN
        else None
    )


@dataclass
class _Booster:
    """Training state for one class: its fitted trees and `draft`, the speculative upper splits of the next tree.

    Each pass aggregates statistics for the draft's bottom nodes, which roll up to all their ancestors. The tree is
    complete once these statistics confirm the draft. Each pass finalizes at least one level, and often all of them,
    since trees tend to repeat earlier splits.
    """

    label: int
    candidates: list[Split]
    usable: np.ndarray
    max_trees: int
    trees: list[Tree] = field(default_factory=list)
    confirmed: list[tuple[int | None, ...]] = field(default_factory=list)
    cached_row: int = 0
    cached_trees: int = 0
    draft: tuple[int | None, ...] = (None,) * _UPPER_NODES
    settled_nodes: int = 0
    loss: float = math.inf
    done: bool = False

    def line(self) -> tuple[int, BoostedScore]:
        """Return the index of the cached margin row and the trees not yet applied to it."""
        return self.cached_row, BoostedScore(self.trees[self.cached_trees :])

    def cache_is_stale(self) -> bool:
        """Return whether the cached margins need refreshing.

        Every pass re-evaluates the uncached trees. Long fits refresh less often to keep the RDD lineage short.
        """
        max_uncached = min(
            _FIRST_TREES_PER_CACHE + self.cached_trees // _TREES_PER_CACHE,
            _TREES_PER_CACHE,
        )
        return len(self.trees) - self.cached_trees >= max_uncached

    def _splits(self, split_indices: Iterable[int | None]) -> list[Split | None]:
        return [
            None if index is None else self.candidates[index] for index in split_indices
        ]

    def router(self) -> Tree:
        return Tree(
            self._splits(self.draft) + [None] * _BOTTOM_NODES,
            [leaf // 2 for leaf in range(NUM_INTERNAL_NODES + 1)],
        )

    def advance(self, stats: np.ndarray, loss: float) -> None:
        if self.trees and not self.settled_nodes:
            improved = self.loss - loss >= EARLY_STOP_TOLERANCE * max(loss, 0.01)
            if not improved:
                self.trees.pop()
            self.loss, self.done = (
                loss,
                not improved or len(self.trees) >= self.max_trees,
            )
        if not self.done:
            self._grow(stats)

    def _next_draft(self) -> tuple[int | None, ...]:
        """Return the upper splits that last followed the current draft, defaulting to the draft itself."""
        successors = dict(zip(self.confirmed, self.confirmed[1:]))
        return successors.get(self.draft, self.draft)

    def _grow(self, stats: np.ndarray) -> None:
        nodes = [
            node
            for level in range(TREE_DEPTH)
            for node in np.sum(np.split(stats, 2**level), axis=1)
        ]
        open_nodes = nodes[self.settled_nodes :]
        best_splits = (
            *self.draft[: self.settled_nodes],
            *(_find_best_split(self.usable, node) for node in open_nodes),
        )
        if (upper := best_splits[:_UPPER_NODES]) != self.draft:
            if upper[0] != self.draft[0]:
                # Statistics computed under a different root are a poor guide, so prefer the last tree with this root.
                upper = next(
                    (
                        previous
                        for previous in reversed(self.confirmed)
                        if previous[0] == upper[0]
                    ),
                    upper,
                )
            self.draft, self.settled_nodes = upper, 2 * self.settled_nodes + 1
            return
        # The loss gradient is 4x the residual and updates half the log-odds. The first tree fits labels of +/-1.
        step = 8 * LEARNING_RATE if self.trees else 4
        leaves = []
        for node, split_index in zip(stats, best_splits[_UPPER_NODES:]):
            right = np.zeros(len(node)) if split_index is None else node[:, split_index]
            for row_count, weight, residual in (node[:, -1] - right, right):
                leaves.append(float(step * residual / weight) if row_count else 0.0)
        self.trees.append(Tree(self._splits(best_splits), leaves))
        self.confirmed.append(self.draft)
        self.draft, self.settled_nodes = self._next_draft(), 0


def _fit_binning(
    batches: RDD, num_numeric: int, level_sizes: Sequence[int], weights: np.ndarray
) -> _Binning:
    def select_edge_sample(batch: tuple) -> tuple[np.ndarray, np.ndarray]:
        codes, labels, held_out, in_edge_sample = batch
        mask = in_edge_sample & ~held_out
        return codes[:num_numeric, mask], weights[labels[mask]]

    values, row_weights = map(
        np.hstack, zip(*batches.map(select_edge_sample).collect())
    )
    return _Binning(
        [compute_bin_edges(feature_values, row_weights) for feature_values in values],
        level_sizes,
    )


def _unique_with_inverse(items: list) -> tuple[list, list[int]]:
    """Return the distinct items and each original item's index among them."""
    distinct = [item for index, item in enumerate(items) if items.index(item) == index]
    return distinct, list(map(distinct.index, items))


def fit_boosted_trees(
    batches: RDD,
    num_numeric: int,
    level_sizes: Sequence[int],
    weights: np.ndarray,
    max_trees: int,
    feature_subsets: Sequence[Collection[int]],
) -> list[list[BoostedScore]]:
    """Fit one ensemble per feature subset and class, stopping before the first tree that fails to reduce held-out loss.

    Each batch contains encoded features (`num_numeric` numeric ones, then categorical ones), class indices, a
    held-out mask and a bin-edge sample mask. `weights` holds the row weight for each class.
    """
    binning = _fit_binning(batches, num_numeric, level_sizes, weights)
    candidates = binning.candidates()
    masks = [
        np.array([split.input in subset for split in candidates], bool)
        for subset in feature_subsets
    ]
    models = [
        [_Booster(label, candidates, mask, max_trees) for label in range(len(weights))]
        for mask in masks
    ]
    caches = [
        batches.mapPartitions(partial(_iter_binned_blocks, binning)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
    ]
    try:
        while active := [
            booster for model in models for booster in model if not booster.done
        ]:
            if any(booster.cache_is_stale() for booster in active):
                updates, margin_rows = _unique_with_inverse(
                    [booster.line() for booster in active]
                )
                caches.append(
                    caches[-1]
                    .map(partial(_update_margins, updates))
                    .persist(StorageLevel.MEMORY_AND_DISK)
                )
                for booster, row in zip(active, margin_rows):
                    booster.cached_row, booster.cached_trees = row, len(booster.trees)
            work, work_indices = _unique_with_inverse(
                [
                    (booster.label, *booster.line(), booster.router())
                    for booster in active
                ]
            )
            stats, losses = sum_partials(
                caches[-1].mapPartitions(
                    partial(_compute_partition_histograms, binning, weights, work)
                )
            )
            if len(caches) > 1:
                caches.pop(0).unpersist()
            for booster, work_index in zip(active, work_indices):
                loss, weight = losses[work_index]
                booster.advance(stats[work_index], loss / weight if weight else 0.0)
    finally:
        for cache in caches:
            cache.unpersist()
    return [
        [BoostedScore(list(map(binning.on_codes, booster.trees))) for booster in model]
        for model in models
    ]


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
