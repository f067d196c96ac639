"""Tests for business metric definitions, using small inputs with hand-calculated expected values."""

from __future__ import annotations

from careledger.operators import constraints, flow, revenue, scorecards
from tests.rows import collect_as_dict, claim, day, patient, records, make_spine, visit


def make_claims_spine(spark, *claims):
    """Build a spine for a single patient with one visit per claim."""
    return make_spine(
        spark, [patient(1)], [visit(row["visit_id"]) for row in claims], list(claims)
    )


def test_billed_amount_splits_into_collected_leakage_and_pending(spark):
    spine_df = make_claims_spine(
        spark,
        claim(1, approved_amount=800),
        claim(2, approved_amount=None),
        claim(3, claim_status="Pending", approved_amount=700),
        claim(4, claim_status="Rejected", approved_amount=100),
    )
    actual = {
        row.visit_id: (row.collected_amount, row.leakage_amount, row.pending_amount)
        for row in spine_df.collect()
    }
    assert actual == {
        1: (800, 200, 0),
        2: (0, 1000, 0),
        3: (0, 0, 1000),
        4: (0, 900, 0),
    }

    amounts = {
        (row.basis, row.component): row.amount
        for row in revenue.waterfall(spine_df).collect()
    }
    assert (amounts["recorded", "collected"], amounts["recorded", "leakage"]) == (
        800,
        2100,
    )
    assert (amounts["imputed", "collected"], amounts["imputed", "leakage"]) == (
        1800,
        1100,
    )


def test_payment_days_stats_exclude_unpaid_claims_and_nulls(spark):
    spine_df = make_claims_spine(
        spark,
        claim(1, payment_days=10),
        claim(2, payment_days=20.5),
        claim(3, payment_days=None, billed_amount=0, approved_amount=0),
        claim(4, payment_days=900, claim_status="Rejected", approved_amount=250),
    )
    (insurer,) = scorecards.insurers(spine_df).collect()
    assert (
        insurer.avg_payment_days,
        insurer.p90_payment_days,
        insurer.avg_approved_ratio_pct,
    ) == (15.3, 19.5, 25)


def test_tied_departments_share_a_rank(spark):
    risks = {"ER": "High", "er": "High", "General": "Low"}
    visits = [
        visit(i, department=name, risk_score=risk)
        for i, (name, risk) in enumerate(risks.items())
    ]
    scorecard_df = scorecards.departments(
        make_spine(spark, [patient(1)], visits, [claim(i) for i in range(3)])
    )
    assert collect_as_dict(scorecard_df, "department", "risk_rank") == {
        "ER": 1,
        "er": 1,
        "General": 3,
    }


def test_weekly_length_of_stay_weights_days_equally(spark):
    stays = [(0, 1), (0, 1), (0, 1), (6, 9), (7, 2)]
    visits = [
        visit(i, visit_date=day(offset), length_of_stay_hours=hours)
        for i, (offset, hours) in enumerate(stays)
    ]
    weekly_df = flow.weekly_flow(
        flow.daily_flow(
            make_spine(spark, [patient(1)], visits, [claim(i) for i in range(5)])
        )
    )
    assert collect_as_dict(weekly_df, "week_start", "avg_los_hours") == {
        day(0): 5,
        day(7): 2,
    }


def test_stored_records_are_checked_against_every_constraint(spark):
    patients = [patient(1), patient(1, age=121), patient(1, city=None)]
    visits = [visit(1), visit(2, 9), visit(3, 9), visit(4, None)]
    report_df = constraints.constraint_violations(
        records(spark, patients, visits, [claim(1, approved_amount=1001)])
    )
    violations = {tuple(row[:3]): row.violations for row in report_df.collect()}
    assert len(violations) == 36
    assert {constraint: count for constraint, count in violations.items() if count} == {
        ("patients", "patient_id", "unique"): 2,
        ("patients", "age", "check"): 1,
        ("patients", "city", "not_null"): 1,
        ("visits", "patient_id", "foreign_key"): 2,
        ("visits", "patient_id", "not_null"): 1,
        ("billing", "approved_amount", "check"): 1,
    }
