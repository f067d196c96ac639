"""Fitted model parameters as plain data, with scoring for one Arrow batch of encoded rows.

This representation lets a model be saved as one small JSON document and lets explainers inspect
its parameters. `codes` is always a matrix with one row per feature and one column per record.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, replace

import numpy as np
from pyspark import cloudpickle

TREE_DEPTH = 3
NUM_INTERNAL_NODES = 2**TREE_DEPTH - 1
NUM_PATTERNS = 2**NUM_INTERNAL_NODES


@dataclass(frozen=True)
class AdditiveScore:
    """A linear scorer with an intercept, a slope per numeric feature, and an effect per categorical level."""

    intercept: float
    slopes: list[float]
    level_effects: list[list[float]]

    def contributions(self, codes: np.ndarray) -> np.ndarray:
        terms = np.zeros_like(codes)
        for index, slope in enumerate(self.slopes):
            terms[index] = slope * codes[index]
        for index, effects in enumerate(self.level_effects, start=len(self.slopes)):
            terms[index] = np.take(effects, codes[index].astype(np.intp))
        return terms

    def margin(self, codes: np.ndarray) -> np.ndarray:
        return sum(self.contributions(codes), start=self.intercept)

    def changes_from_swaps(
        self, codes: np.ndarray, replacement_codes: np.ndarray
    ) -> np.ndarray:
        """For each feature, return the margin change when only that feature is taken from `replacement_codes`."""
        return self.contributions(replacement_codes) - self.contributions(codes)


@dataclass(frozen=True)
class Split:
    """A split that sends a record right if its numeric value exceeds `threshold` or its category code is `level`."""

    input: int
    threshold: float | None = None
    level: int | None = None

    def goes_right(self, codes: np.ndarray) -> np.ndarray:
        return (
            codes[self.input] > self.threshold
            if self.level is None
            else codes[self.input] == self.level
        )


def _build_leaf_lookup() -> np.ndarray:
    patterns = np.arange(NUM_PATTERNS)
    node = np.zeros(NUM_PATTERNS, dtype=np.intp)
    for _ in range(TREE_DEPTH):
        node = 2 * node + 1 + (patterns >> node & 1)
    return node - NUM_INTERNAL_NODES


_LEAF_BY_PATTERN = _build_leaf_lookup()


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in breadth-first order. A node without a split sends every record left.

    A record's pattern is a bitmask with one bit per node, set where it would go right. Evaluating all nodes at once
    avoids branching per record, and the pattern alone determines the leaf.
    """

    splits: list[Split | None]
    leaves: list[float]

    def patterns(self, codes: np.ndarray) -> np.ndarray:
        patterns = np.zeros(codes.shape[1], dtype=np.uint8)
        for node, split in enumerate(self.splits):
            if split:
                patterns |= split.goes_right(codes).view(np.uint8) * np.uint8(1 << node)
        return patterns

    def value_by_pattern(self) -> np.ndarray:
        return np.take(self.leaves, _LEAF_BY_PATTERN)

    def bits_by_input(self) -> dict[int, int]:
        """Map each feature index used by the tree to a bitmask of the nodes that split on it."""
        feature_masks: dict[int, int] = {}
        for node, split in enumerate(self.splits):
            if split:
                feature_masks[split.input] = (
                    feature_masks.get(split.input, 0) | 1 << node
                )
        return feature_masks


@dataclass(frozen=True)
class BoostedScore:
    """A tree ensemble whose outputs sum to the one-vs-rest log-odds of a class."""

    trees: list[Tree]

    def inputs(self) -> set[int]:
        """Return the indices of the features used in any split."""
        return {index for tree in self.trees for index in tree.bits_by_input()}

    def on_inputs(self, feature_indices: list[int]) -> BoostedScore:
        """Return an equivalent scorer reindexed to `feature_indices`, which must include every feature it uses."""

        def reindex_split(split: Split | None) -> Split | None:
            return split and replace(split, input=feature_indices.index(split.input))

        return BoostedScore(
            [
                Tree(list(map(reindex_split, tree.splits)), tree.leaves)
                for tree in self.trees
            ]
        )

    def margin(self, codes: np.ndarray) -> np.ndarray:
        return sum(
            tree.value_by_pattern().take(tree.patterns(codes)) for tree in self.trees
        )

    def changes_from_swaps(
        self, codes: np.ndarray, replacement_codes: np.ndarray
    ) -> np.ndarray:
        """For each feature, return the margin change when only that feature is taken from `replacement_codes`."""
        deltas = np.zeros_like(codes)
        for tree in self.trees:
            values = tree.value_by_pattern()
            patterns = tree.patterns(codes)
            changed_bits = patterns ^ tree.patterns(replacement_codes)
            original_values = values.take(patterns)
            for index, feature_mask in tree.bits_by_input().items():
                deltas[index] += (
                    values.take(patterns ^ (changed_bits & feature_mask))
                    - original_values
                )
        return deltas


ClassScore = AdditiveScore | BoostedScore


def class_margins(scores: list[ClassScore], codes: np.ndarray) -> np.ndarray:
    """Return one row of margins per class, replacing NaN and infinity with finite values."""
    with np.errstate(over="ignore", invalid="ignore"):
        return np.nan_to_num(np.stack([score.margin(codes) for score in scores]))


def score_from_document(document: dict) -> ClassScore:
    """Deserialize a scorer from the output of `dataclasses.asdict`."""
    if "trees" not in document:
        return AdditiveScore(**document)
    return BoostedScore(
        [
            Tree([split and Split(**split) for split in tree["splits"]], tree["leaves"])
            for tree in document["trees"]
        ]
    )


# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
