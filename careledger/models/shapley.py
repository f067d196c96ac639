"""Exact Shapley values for one class score, with absent features marginalized over a background dataset.

Only a few sufficient statistics (`background_sums`) are needed, so Spark can aggregate a background of any size.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from careledger.models.scorers import (
    NUM_PATTERNS,
    AdditiveScore,
    BoostedScore,
    ClassScore,
    Tree,
)


@dataclass(frozen=True)
class Explainer:
    """The mean background score, and a function that maps encoded features to Shapley values relative to it."""

    base_value: float
    attribute: Callable[[np.ndarray], np.ndarray]


def background_sums(score: ClassScore, codes: np.ndarray) -> np.ndarray:
    """Return each feature's total contribution for an additive score, or per-tree pattern counts for a boosted one."""
    if isinstance(score, AdditiveScore):
        return score.contributions(codes).sum(axis=1)
    return np.concatenate(
        [
            np.bincount(tree.patterns(codes), minlength=NUM_PATTERNS)
            for tree in score.trees
        ]
    )


def _shapley_values_by_pattern(
    tree: Tree, background: np.ndarray
) -> dict[int, np.ndarray]:
    """Compute the Shapley value of each of a tree's features for every possible pattern.

    A coalition's payoff is the tree's mean output when its features' bits come from the explained pattern and
    all other bits from the background. A tree uses at most seven features, so all coalitions can be enumerated.
    """
    feature_masks = tree.bits_by_input()
    values = tree.value_by_pattern()
    patterns = np.arange(NUM_PATTERNS)
    observed = np.flatnonzero(background)
    coalitions = {0: 0}
    for feature_mask in feature_masks.values():
        coalitions |= {
            mask | feature_mask: size + 1 for mask, size in coalitions.items()
        }
    payoffs = {
        mask: values[(patterns & mask)[:, None] | (observed & ~mask)]
        @ background[observed]
        for mask in coalitions
    }
    return {
        index: sum(
            (payoffs[mask | feature_mask] - payoffs[mask])
            / (len(feature_masks) * math.comb(len(feature_masks) - 1, size))
            for mask, size in coalitions.items()
            if not mask & feature_mask
        )
        for index, feature_mask in feature_masks.items()
    }


def _build_tree_explainer(score: BoostedScore, means: np.ndarray) -> Explainer:
    backgrounds = list(zip(score.trees, means.reshape(-1, NUM_PATTERNS)))
    lookup_tables = [
        (tree, _shapley_values_by_pattern(tree, background))
        for tree, background in backgrounds
    ]

    def attribute(codes: np.ndarray) -> np.ndarray:
        shapley_values = np.zeros_like(codes)
        for tree, by_feature in lookup_tables:
            patterns = tree.patterns(codes)
            for index, by_pattern in by_feature.items():
                shapley_values[index] += by_pattern.take(patterns)
        return shapley_values

    return Explainer(
        float(
            sum(
                tree.value_by_pattern() @ background for tree, background in backgrounds
            )
        ),
        attribute,
    )


def build_explainer(score: ClassScore, means: np.ndarray) -> Explainer:
    """Build an explainer for `score`. `means` are the `background_sums` divided by the background row count."""
    if isinstance(score, BoostedScore):
        return _build_tree_explainer(score, means)
    return Explainer(
        score.intercept + float(means.sum()),
        lambda codes: score.contributions(codes) - means[:, None],
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
