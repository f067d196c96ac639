"""Tests that scoring reads only the feature columns a model uses."""

from __future__ import annotations

import pytest

from tests.stumps import LARGE_AMOUNT, WARD_B, make_stump_model


@pytest.mark.parametrize(
    ("splits", "columns", "expected"),
    [
        ((None, WARD_B, LARGE_AMOUNT), ("amount", "ward"), [[0, 0, 1], [0, 1, 0]]),
        ((None, WARD_B, None), ("ward",), [[0, 0, 0], [0, 1, 0]]),
        ((None, None, None), ("age",), [[0, 0, 0], [0, 0, 0]]),
    ],
)
def test_tree_scoring_does_not_require_unused_features(
    spark, splits, columns, expected
):
    df = spark.createDataFrame(
        [(40, 9.0, "a"), (50, None, "b")], "age int, amount double, ward string"
    )
    scored_df = make_stump_model(*splits).with_margins(df.select(*columns), "margins")
    assert [row.margins for row in scored_df.collect()] == expected
