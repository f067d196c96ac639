"""Check column quantiles and binning against brute-force results."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from careledger.operators import distributions
from careledger.operators.distributions import (
    compute_decile_edges,
    in_bins,
    compute_medians,
    unpivot_numeric_columns,
)

LEVELS = [Fraction(step, 100) for step in (0, 1, 25, 50, 90, 100)]


@pytest.mark.parametrize("cells_per_pass", [100_000, 150], ids=["usual", "many passes"])
def test_quantiles_match_numpy_regardless_of_skew(spark, monkeypatch, cells_per_pass):
    monkeypatch.setattr(distributions, "_CELLS_PER_SPLIT_PASS", cells_per_pass)
    rng, size = np.random.default_rng(7), 3000
    columns = {
        "ids": 3e9 + rng.permutation(size),
        "signed": rng.normal(0, 1e-5, size),
        "huge": rng.choice([-1, 1], size) * 10.0 ** rng.uniform(-300, 300, size),
        "piled": np.where(
            rng.random(size) < 0.4, 500.0, rng.uniform(499, 501, size).round(2)
        ),
        "last_bits": 1 + rng.integers(0, 50, size) * 2.0**-52,
    }
    df = spark.createDataFrame(pa.table(columns))
    actual = distributions.compute_distributions(
        unpivot_numeric_columns(df, df.columns), df.columns, LEVELS
    )
    for name, values in columns.items():
        expected = np.quantile(values, [float(level) for level in LEVELS])
        np.testing.assert_allclose(
            [actual[name].quantile(level) for level in LEVELS], expected, rtol=1e-12
        )


def test_missing_and_infinite_values_are_skipped(spark):
    values = [None, math.nan, math.inf, 1.0, 4.0]
    df = spark.createDataFrame(
        [(value, None) for value in values], "some double, none double"
    )
    assert compute_medians(df, df.columns) == {"some": 2.5, "none": 0.0}


def test_decile_edges_are_exact_distinct_and_within_range(spark):
    rows = [(round(10 + i / 10, 1), 0.0 if i < 7 else float(i), 1.0) for i in range(16)]
    df = spark.createDataFrame(rows, "even double, piled double, constant double")
    assert compute_decile_edges(df, df.columns, 5) == {
        "even": [10.15, 10.3, 10.45, 10.6, 10.75, 10.9, 11.05, 11.2, 11.35],
        "piled": [7.5, 9.0, 10.5, 12.0, 13.5],
    }


def test_distinct_values_in_same_histogram_cell_are_counted_separately(spark):
    df = spark.createDataFrame(
        [(10**9 + i % 10, 10**9 + i % 11) for i in range(110)],
        "ten bigint, eleven bigint",
    )
    assert list(compute_decile_edges(df, df.columns, 11)) == ["eleven"]


def test_bins_include_lower_bound_and_preserve_nulls(spark):
    df = spark.createDataFrame(
        [(x, x) for x in (-5.0, -0.0, 0.5, 1.0, None)], "cut double, uncut double"
    )
    binned_df = in_bins(df, {"cut": [0.0, 1.0], "uncut": []})
    assert binned_df.collect() == [(0, 0), (1, 0), (1, 0), (2, 0), (None, None)]
