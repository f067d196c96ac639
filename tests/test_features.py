from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from careledger.catalogue import CATALOGUE, LeakageError, require_no_leakage
from careledger.domain import CLAIM_OUTCOME, CLAIM_STATUSES, RISK_SCORES, VISIT_RISK
from careledger.operators import features
from careledger.operators.features import FRAME_COLUMNS, feature_frame
from careledger.operators.splits import (
    EmptySplitError,
    SplitFrame,
    SplitMonths,
    TimeSplit,
)
from careledger.runtime import checkpoint
from tests.rows import collect_as_dict, claim, day, patient, make_spine, table, visit

_RNG = random.Random(3)
PATIENTS = [patient(i, insurance_provider=f"insurer {i % 2}") for i in range(6)]
VISITS = [
    visit(
        i,
        _RNG.choice([0, 0, 0, 1, 2, 3, 4]),
        visit_date=day(_RNG.choice([0, 1, 30, 31, 32, 61, 62])),
        doctor_id=_RNG.randrange(3),
        risk_score=_RNG.choice(RISK_SCORES),
    )
    for i in range(80)
]
CLAIMS = [claim(i, claim_status=_RNG.choice(CLAIM_STATUSES)) for i in range(70)]


def collect_features_by_visit(spark, visits, claims, since=None):
    return {
        row.visit_id: row
        for row in feature_frame(
            make_spine(spark, PATIENTS, visits, claims), since
        ).collect()
    }


def test_visits_are_sorted_once_before_adding_derived_columns(spark, capsys):
    features_df = feature_frame(
        checkpoint(make_spine(spark, PATIENTS, VISITS, CLAIMS)), by_date=True
    )
    features_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan
    assert (
        plan.count("Sort [visit_date") == 1
        and "target_risk_score" not in plan.partition("Sort [visit_date")[2]
    )
    partition_dates = features_df.select(spark_partition_id(), "visit_date").collect()
    assert len(partition_dates) == len(CLAIMS) and partition_dates == sorted(
        partition_dates
    )


def test_categorical_columns_are_encoded_for_shuffle_and_restored(spark, monkeypatch):
    null_overrides = [
        {},
        {"department": None},
        {"visit_type": None},
        {"risk_score": None},
        {"doctor_id": None},
    ]
    visits = [
        row | null_overrides[row["visit_id"] % len(null_overrides)]
        for row in VISITS + VISITS[:5]
    ]
    spine_df = checkpoint(make_spine(spark, PATIENTS, visits, CLAIMS))
    original_with_doctor_load = features.with_doctor_load
    has_string_cols = []

    def spy_with_doctor_load(df, *args):
        has_string_cols.append("string" in dict(df.dtypes).values())
        return original_with_doctor_load(df, *args)

    monkeypatch.setattr(features, "with_doctor_load", spy_with_doctor_load)
    rows_with_encoding = Counter(feature_frame(spine_df).collect())
    assert has_string_cols == [False] and rows_with_encoding.total() == len(CLAIMS) + 5
    monkeypatch.setattr(features, "fits_broadcast", lambda categories: False)
    assert Counter(
        feature_frame(spine_df).collect()
    ) == rows_with_encoding and has_string_cols == [False, True]


def test_history_features_match_brute_force(spark):
    rows = list(collect_features_by_visit(spark, VISITS, CLAIMS).values())
    assert len(rows) == len(CLAIMS)
    for row in rows:
        prior_visits = [other for other in rows if other.visit_date < row.visit_date]
        patient_visits = [
            other for other in prior_visits if other.patient_id == row.patient_id
        ]
        provider_rejection_flags = [
            other.target_is_rejected
            for other in prior_visits
            if other.insurance_provider == row.insurance_provider
        ]
        recent_visits = [
            other
            for other in prior_visits
            if (row.visit_date - other.visit_date).days <= 30
        ]
        assert row.prior_visit_count == len(patient_visits)
        assert row.prior_high_risk_count == sum(
            other.target_is_high_risk for other in patient_visits
        )
        assert row.prior_rejection_count == sum(
            other.target_is_rejected for other in patient_visits
        )
        assert row.days_since_last_visit == min(
            ((row.visit_date - other.visit_date).days for other in patient_visits),
            default=None,
        )
        assert row.doctor_load_30d == sum(
            other.doctor_id == row.doctor_id for other in recent_visits
        )
        assert row.provider_prior_rejection_rate == (
            sum(provider_rejection_flags) / len(provider_rejection_flags)
            if provider_rejection_flags
            else None
        )


def test_outcome_does_not_leak_into_same_day_or_earlier_rows(spark):
    changed_id = next(
        row["visit_id"]
        for row in VISITS
        if row["visit_date"] == day(31) and row["risk_score"] == "Low"
    )
    visits = [
        row | {"risk_score": "High"} if row["visit_id"] == changed_id else row
        for row in VISITS
    ]
    claims = [
        row | {"claim_status": "Rejected"} if row["visit_id"] == changed_id else row
        for row in CLAIMS
    ]
    before = collect_features_by_visit(spark, VISITS, CLAIMS)
    after = collect_features_by_visit(spark, visits, claims)
    affected_dates = [
        row.visit_date
        for visit_id, row in before.items()
        if visit_id != changed_id and row != after[visit_id]
    ]
    assert min(affected_dates) > day(31)


def test_since_filter_still_uses_full_history(spark):
    expected = {
        visit_id: row
        for visit_id, row in collect_features_by_visit(spark, VISITS, CLAIMS).items()
        if row.visit_date >= day(61)
    }
    assert collect_features_by_visit(spark, VISITS, CLAIMS, since=day(61)) == expected


def test_every_feature_is_catalogued():
    keys_and_targets = [
        name
        for name in FRAME_COLUMNS
        if name not in {field.name for field in CATALOGUE}
    ]
    assert keys_and_targets == list(FRAME_COLUMNS[:7])


@pytest.mark.parametrize(
    ("spec", "leak"),
    [
        (VISIT_RISK, "risk_score"),
        (VISIT_RISK, "billed_amount"),
        (CLAIM_OUTCOME, "approved_amount"),
        (CLAIM_OUTCOME, "billing_lag_days"),
        (CLAIM_OUTCOME, "target_is_rejected"),
    ],
)
def test_leakage_check_rejects_features_unavailable_at_prediction_time(spec, leak):
    require_no_leakage(spec)
    with pytest.raises(LeakageError, match=leak):
        require_no_leakage(replace(spec, numeric=(*spec.numeric, leak)))


def test_split_boundary_is_clamped_to_month_end(spark):
    expected = {
        date(2024, 5, 31): "train",
        date(2025, 2, 27): "train",
        date(2025, 2, 28): "val",
        date(2025, 3, 27): "val",
        date(2025, 3, 28): "test",
        date(2031, 1, 1): "test",
    }
    visits_df = table(
        spark,
        "visits",
        [visit(i, visit_date=visit_date) for i, visit_date in enumerate(expected)],
    )
    assert (
        collect_as_dict(
            TimeSplit.of(visits_df).label(visits_df), "visit_date", "split_name"
        )
        == expected
    )
    with pytest.raises(EmptySplitError, match="val"):
        SplitFrame.of(visits_df, SplitMonths(train=2))
