from __future__ import annotations

import json
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from careledger.domain import CLAIM_OUTCOME
from careledger.operators.input_drift import PsiReference, psi_band
from careledger.operators.log_windows import LogWindow
from careledger.operators.requests import request_body
from careledger.queries import monitoring
from tests.comparing import assert_same_table, run_reference_query
from tests.rows import NOON, day, make_log_row, records, table


def test_psi_band_boundaries(spark):
    values = [0.0, 0.0999, 0.10, 0.2499, 0.25, None]
    bands = (
        spark.range(1)
        .select(*[psi_band(lit(value).cast("double")) for value in values])
        .first()
    )
    assert list(bands) == [
        "stable",
        "stable",
        "moderate",
        "moderate",
        "significant",
        "unknown",
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("last-week", [0, 1, 2]),
        ("last-day", [0, 1]),
        ("caller:desk-3", [3]),
        ("2025-02-03T12:00..2025-02-10T13:00+01:00", [1, 2]),
    ],
)
def test_windows_are_start_inclusive_and_end_exclusive(spark, text, expected):
    ages = [
        timedelta(0),
        timedelta(days=1),
        timedelta(days=7),
        timedelta(days=7, microseconds=1),
    ]
    rows = [
        make_log_row(i, ts=NOON - age, client_host=f"desk-{i}")
        for i, age in enumerate(ages)
    ]
    log_df = table(spark, "prediction_log", rows)
    assert (
        sorted(row.id for row in LogWindow.parse(text).rows(log_df).collect())
        == expected
    )


@pytest.mark.parametrize(
    "text", ["last-month", "", "yesterday..today", "2025-02-02..2025-02-01"]
)
def test_rejects_invalid_windows(text):
    with pytest.raises(ValueError):
        LogWindow.parse(text)


def test_psi_smooths_buckets_empty_in_both_reference_and_current(spark):
    def make_inputs(ages):
        df = spark.createDataFrame(
            [("B", float(age)) for age in ages], "model string, age double"
        )
        return df.withColumns(
            {name: lit(0.0) for name in CLAIM_OUTCOME.inputs if name != "age"}
        )

    # The first decile falls between 9 and 50 and the rest equal 50, so the bucket between the two edges is empty.
    reference = PsiReference.of(make_inputs([*range(10), *[50] * 89, 60]))
    current_df = make_inputs([1, 2, 70])
    assert reference.cuts == {"age": [45.9, 50.0]}
    psi_df = reference.psi(
        reference.bucket_counts(current_df, ["model"]),
        current_df.select("model").distinct(),
    )
    reference_dist = np.array([10.5, 0.5, 90.5]) / 101.5
    current_dist = np.array([2.5, 0.5, 1.5]) / 4.5
    assert psi_df.filter("feature = 'age'").first().psi == pytest.approx(
        np.sum((current_dist - reference_dist) * np.log(current_dist / reference_dist))
    )


def test_approx_weekly_drift_is_within_tolerance_of_exact_distances(spark, data_dir):
    expected = run_reference_query(data_dir, "_weekly_distances")
    assert_same_table(
        monitoring.approx_weekly_drift(spark, data_dir), expected, tolerance=0.01
    )
