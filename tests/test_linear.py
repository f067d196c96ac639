"""Test the linear model's loss and gradient against a dense one-hot design matrix."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pytest

from careledger.models.linear import DesignSpec


@pytest.mark.parametrize(
    ("sizes", "bundles"), [((4, 3, 7), 1), ((3, 5, 3000, 2, 6), 3)]
)
def test_aggregating_levels_per_bundle_gives_exact_loss_and_gradient(
    sizes, bundles, monkeypatch
):
    rng = np.random.default_rng(5)
    design = DesignSpec(2, sizes, np.array([0.5, 1.0, 2.0]))
    numeric_features = rng.normal(size=(2, 200))
    level_codes = [rng.integers(size, size=200) for size in sizes]
    labels = rng.integers(3, size=200)
    coefficients = rng.normal(size=(3, design.width))
    indicators = [
        codes == np.arange(size - 1)[:, None] for codes, size in zip(level_codes, sizes)
    ]
    design_matrix = np.vstack([numeric_features, *indicators, np.ones(200)])
    sample_weights = design.weights[labels]
    exp_logits = np.exp(coefficients @ design_matrix)
    one_hot_labels = labels == np.arange(3)[:, None]
    probabilities = exp_logits / exp_logits.sum(axis=0)

    monkeypatch.setattr(np, "bincount", Mock(wraps=np.bincount))
    loss, gradient = design.loss_and_gradient(
        coefficients, (np.vstack([numeric_features, *level_codes]), labels)
    )
    assert loss == pytest.approx(
        -(np.log(probabilities) * one_hot_labels * sample_weights).sum(), rel=1e-12
    )
    np.testing.assert_allclose(
        gradient,
        (probabilities - one_hot_labels) * sample_weights @ design_matrix.T,
        atol=1e-10,
    )
    assert np.bincount.call_count == 3 * bundles
