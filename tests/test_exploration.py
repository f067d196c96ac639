"""Tests for approximate or randomised analyses, and for analyses of sparse or empty input."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest
import yaml
from pyspark.sql.functions import udf

from careledger.operators import diagnostics, profiling, revenue, scorecards
from careledger.operators.distributions import value_counts
from careledger.queries import exploration, sql
from tests.comparing import assert_same_table, run_reference_query
from tests.rows import make_spine


def test_approx_profile_is_within_error_bounds(spark, data_dir):
    feature_columns = run_reference_query(data_dir, "feature_frame_build").to_pydict()
    profile = exploration.approx_feature_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(feature_columns)
    for row in profile:
        values = [
            value for value in feature_columns[row.column_name] if value is not None
        ]
        assert row.row_count - row.n_missing == len(values)
        assert row.approx_unique == pytest.approx(len(set(values)), rel=0.05, abs=1)
        if type(values[0]) not in (int, float, Decimal):
            assert row.p50 is None
            continue
        numeric_values = np.array(values, float)
        assert (row.min_value, row.max_value) == (
            numeric_values.min(),
            numeric_values.max(),
        )
        for level, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert (
                np.mean(numeric_values < estimate) - 0.01
                <= level
                <= np.mean(numeric_values <= estimate) + 0.01
            )


def test_exact_profile_matches_pandas(spark, data_dir):
    features_pdf = run_reference_query(data_dir, "feature_frame_build").to_pandas()
    for row in exploration.feature_frame_profile(spark, data_dir).collect():
        values = features_pdf[row.column_name].dropna()
        assert (row.n_missing, row.n_unique) == (
            len(features_pdf) - len(values),
            values.nunique(),
        )
        if row.top_value is None:
            numeric_values = values.astype(float)
            assert [row.p25, row.p50, row.p75] == pytest.approx(
                numeric_values.quantile([0.25, 0.5, 0.75]).tolist()
            )
            assert (row.mean_value, row.std_value) == pytest.approx(
                (numeric_values.mean(), numeric_values.std()), abs=0.00501
            )
            assert row.skew_value == pytest.approx(numeric_values.skew(), abs=0.000501)


def test_mutual_information_is_exact_with_low_noise_floor(spark, data_dir):
    signal = exploration.feature_signal(spark, data_dir).toArrow()
    assert_same_table(
        signal.drop_columns("noise_floor"),
        run_reference_query(data_dir, "_feature_information"),
    )
    rows = {(row["model"], row["feature"]): row for row in signal.to_pylist()}
    assert rows["A", "risk_score"]["pct_of_entropy"] == 100
    assert all(0 <= row["noise_floor"] < 0.01 for row in rows.values())


def test_value_counts_converts_only_distinct_values(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf
    def to_string(value):
        udf_calls.add(1)
        return str(value)

    df = spark.range(60).selectExpr(
        "id % 2 as parity", "nullif(id < 20, true) as early"
    )
    counts = value_counts(
        df, df.columns, lambda value, _: {"text": to_string(value)}
    ).collect()
    assert sorted(counts) == [
        ("early", "False", 40),
        ("early", "None", 20),
        ("parity", "0", 30),
        ("parity", "1", 30),
    ]
    assert udf_calls.value == 4


def test_profile_keeps_large_ids_distinct_and_handles_constant_and_sparse_columns(
    spark,
):
    rows = [(2**62 + i, 7, 5 if i == 0 else None, None) for i in range(3)]
    df = spark.createDataFrame(
        rows, "id bigint, constant int, single int, empty string"
    )
    profile = {row.column_name: row for row in profiling.exact_profile(df).collect()}
    assert profile["id"].n_unique == 3
    assert (profile["constant"].std_value, profile["constant"].skew_value) == (0, 0)
    assert (
        profile["single"].p75,
        profile["single"].std_value,
        profile["single"].skew_value,
    ) == (5, None, None)
    assert (
        profile["empty"].pct_missing,
        profile["empty"].n_unique,
        profile["empty"].top_value,
    ) == (100, 0, None)
    non_empty_bins = (
        profiling.histograms(df, ["constant"]).where("visits > 0").collect()
    )
    assert [(row.bin_no, row.bin_low, row.visits) for row in non_empty_bins] == [
        (30, 7.0, 3)
    ]


def test_reports_on_empty_input_are_empty_or_zero(spark):
    empty_df = make_spine(spark, [], [], [])
    assert (
        scorecards.departments(empty_df).collect()
        == diagnostics.monthly_date_counts(empty_df).collect()
        == []
    )
    assert profiling.histograms(empty_df, ["billed_amount"]).collect() == []
    assert [
        (row.amount, row.pct_of_billed) for row in revenue.waterfall(empty_df).collect()
    ] == [(0, None)] * 8
    assert (
        diagnostics.capture_floors(empty_df)
        .select("n_at_floor", "median_value")
        .collect()
        == [(0, None)] * 2
    )
    assert [row.measure for row in diagnostics.date_order(empty_df).collect()] == [
        None
    ] * 7
    assert [row.row_count for row in diagnostics.spine_profile(empty_df).collect()] == [
        0
    ] * 33
