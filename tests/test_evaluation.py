"""Tests for metrics, review economics and fairness, using a few logged claims with hand-computed results."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import lit

from careledger.operators import economics, metrics
from careledger.operators.outcomes import with_outcomes
from tests.rows import (
    collect_as_dict,
    claim,
    make_log_row,
    patient,
    records,
    table,
    visit,
)


def outcomes(spark, *cases):
    """Build labelled predictions from (rejection probability, actual claim status, patient gender) tuples."""
    indexed_cases = list(enumerate(cases))
    log_rows = [
        make_log_row(i, visit_id=i, probabilities=json.dumps({"Rejected": p}))
        for i, (p, _, _) in indexed_cases
    ]
    source_tables = records(
        spark,
        [patient(i, gender=gender) for i, (_, _, gender) in indexed_cases],
        [visit(i, i) for i, _ in indexed_cases],
        [
            claim(i, claim_status=status, billed_amount=10_000)
            for i, (_, status, _) in indexed_cases
        ],
    )
    return with_outcomes(
        table(spark, "prediction_log", log_rows), source_tables
    ).withColumn("split_name", lit("val"))


def test_auc_gives_ties_half_credit_and_does_not_interpolate_precision(spark):
    claims_df = outcomes(
        spark,
        (0.9, "Rejected", "F"),
        (0.5, "Rejected", "F"),
        (0.5, "Paid", "F"),
        (0.1, "Paid", "F"),
    )
    auc_by_class = {
        row.class_name: row[-2:]
        for row in metrics.curve_areas(claims_df, ["model"]).collect()
    }
    assert auc_by_class == {
        "Rejected": pytest.approx((3.5 / 4, 1 / 2 + 1 / 3)),
        "Paid": (0.5, 0.5),
    }


def test_threshold_is_inclusive_and_ties_pick_highest_threshold(spark):
    claims_df = outcomes(
        spark, (0.29, "Rejected", "F"), (0.07, "Paid", "F"), (0.0699999, "Paid", "F")
    )
    sweep_df = economics.sweep_thresholds(claims_df)
    net_recovered = collect_as_dict(sweep_df, "threshold_pct", "net_recovered")
    assert [net_recovered[threshold_pct] for threshold_pct in (6, 7, 8, 29, 30)] == [
        -500,
        1000,
        2500,
        2500,
        0,
    ]
    assert economics.best_threshold_pct(sweep_df) == 29
