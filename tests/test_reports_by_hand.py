"""Report tests on a small hospital dataset, with every expected value calculated by hand.

Six of the seven visits have a claim. Their lengths of stay are 0.5, 2, 10, 4.25, 6 and 1 hours, 23.75 in total.
"""

from __future__ import annotations

import math
from datetime import date

import pytest

from careledger.queries import exploration, monitoring, reporting
from tests.comparing import assert_rows
from tests.rows import claim, write_data_dir, day, patient, visit

FEBRUARY, MARCH, APRIL, MAY = (date(2024, month, 1) for month in (2, 3, 4, 5))

PATIENTS = [
    patient(1, registration_date=day(-10)),
    patient(
        2,
        age=65,
        gender="M",
        city="Norrby",
        insurance_provider="Orvexa",
        chronic_flag=1,
        registration_date=day(1),
    ),
    *[patient(patient_id) for patient_id in (3, 4, 5)],
]
VISIT_FIELDS = (
    "visit_date",
    "department",
    "visit_type",
    "length_of_stay_hours",
    "risk_score",
    "doctor_id",
)
VISITS = {
    (1, 1): (day(0), "ER", "ER", 0.5, "Low", 7),
    (2, 1): (day(0), "ER", "OPD", 2, "High", 7),
    (3, 2): (day(0), "ER", "ICU", 10, "High", 8),
    (4, 2): (day(6), "General", "OPD", 4.25, "Medium", 7),
    (5, 1): (day(28), "General", "OPD", 6, "Low", 8),
    (6, 1): (day(57), "ER", "OPD", 1, "Low", 8),
    (7, 3): (day(0), "General", "OPD", 0.5, "Low", 9),
}
CLAIM_FIELDS = (
    "billed_amount",
    "approved_amount",
    "claim_status",
    "payment_days",
    "billing_date",
)
CLAIMS = {
    1: (500, 400, "Paid", 10, day(0)),
    2: (5000, None, "Paid", None, day(-1)),
    3: (15000, 1500, "Rejected", None, day(31)),
    4: (30000, 100, "Pending", 3, day(36)),
    5: (4500, 0, "Rejected", None, day(30)),
    6: (25000, 25000, "Paid", 21, day(61)),
}


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    data_dir = write_data_dir(
        tmp_path_factory.mktemp("hospital"),
        patients=PATIENTS,
        visits=[
            visit(*ids, **dict(zip(VISIT_FIELDS, values)))
            for ids, values in VISITS.items()
        ],
        billing=[
            claim(visit_id, **dict(zip(CLAIM_FIELDS, values)))
            for visit_id, values in CLAIMS.items()
        ],
    )
    return lambda query: query(spark, data_dir)


def test_department_scorecard_scans_each_table_once(ask, capsys):
    scorecard_df = ask(reporting.department_scorecard)
    scorecard_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 3
    assert_rows(
        scorecard_df,
        (
            "ER",
            4,
            2,
            3.38,
            1.5,
            10.0,
            2,
            50.0,
            25.0,
            50.0,
            25.0,
            45500,
            25400,
            18600,
            0,
            55.8,
            25.0,
            15.5,
            1,
            1,
        ),
        (
            "General",
            2,
            2,
            5.13,
            5.13,
            None,
            0,
            0.0,
            0.0,
            100.0,
            0.0,
            34500,
            0,
            4500,
            30000,
            0.0,
            50.0,
            None,
            2,
            2,
        ),
    )


def test_insurer_doctor_city_and_patient_reports(ask):
    assert_rows(
        ask(reporting.insurer_behavior),
        (
            "Orvexa",
            2,
            0,
            1,
            1,
            0.0,
            50.0,
            50.0,
            10.0,
            None,
            None,
            45000,
            0,
            13500,
            0.0,
            1,
        ),
        (
            "Tavrin Health",
            4,
            3,
            0,
            1,
            75.0,
            0.0,
            25.0,
            60.0,
            15.5,
            19.9,
            35000,
            25400,
            9600,
            72.6,
            2,
        ),
    )
    assert_rows(
        ask(reporting.doctor_workload),
        (7, 3, 2, 2, 1, 2.25, 35500, 0.0, 1),
        (8, 3, 2, 2, 1, 5.67, 44500, 66.7, 2),
    )
    assert_rows(
        ask(reporting.city_revenue_profile),
        ("Eskerby", 4, 35000, 72.6, 25.0),
        ("Norrby", 2, 45000, 0.0, 50.0),
    )
    assert_rows(
        ask(reporting.chronic_utilization),
        (0, 4, 1, 4.0, 25.0, 2.38),
        (1, 2, 1, 2.0, 50.0, 7.13),
    )
    assert_rows(ask(reporting.visits_per_patient), (2, 1), (4, 1))


def test_rejections_by_dimension_and_band(ask):
    assert_rows(
        ask(reporting.rejection_analysis).filter(
            "dimension IN ('billed_band', 'gender') OR top_rank = 1"
        ),
        ("billed_band", "15k-30k", 2, 1, 50.0, 2),
        ("billed_band", "30k+", 1, 0, 0.0, 11),
        ("billed_band", "5k-15k", 1, 0, 0.0, 12),
        ("billed_band", "<5k", 2, 1, 50.0, 3),
        ("gender", "F", 4, 1, 25.0, None),
        ("gender", "M", 2, 1, 50.0, None),
        ("visit_type", "ICU", 1, 1, 100.0, 1),
    )
    assert_rows(
        ask(reporting.denial_cohort),
        ("15k-30k", 3, 2, 1, 0, 1, 40000, 15000, 50.0, 0.0, 50.0, 76.92),
        ("30k+", 4, 1, 0, 1, 0, 30000, 0, 0.0, 100.0, 0.0, 0.0),
        ("5k-15k", 2, 1, 0, 0, 1, 5000, 0, 0.0, 0.0, 100.0, 0.0),
        ("<5k", 1, 2, 1, 0, 1, 5000, 4500, 50.0, 0.0, 50.0, 23.08),
    )


def test_length_of_stay_drivers_use_unrounded_overall_mean(ask):
    assert_rows(
        ask(reporting.length_of_stay_drivers).filter(
            "dimension IN ('age_band', 'risk_score')"
        ),
        ("age_band", "35-49", 4, 2.38, 1.5, -1.58),
        ("age_band", "65+", 2, 7.13, 7.125, 3.17),
        ("risk_score", "High", 2, 6.0, 6.0, 2.04),
        ("risk_score", "Low", 3, 2.5, 1.0, -1.46),
        ("risk_score", "Medium", 1, 4.25, 4.25, 0.29),
    )


def test_flow_by_day_week_weekday_and_month(ask):
    assert_rows(
        ask(reporting.patient_flow_daily).filter("visits > 1"),
        (day(0), 3, 1, 1, 1, 2, 2, 4.17),
    )
    assert_rows(
        ask(reporting.patient_flow_weekly),
        (day(0), 4, 2, 4.21, 1),
        (day(28), 1, 0, 6.0, 2),
        (day(56), 1, 0, 1.0, 2),
    )
    assert_rows(
        ask(reporting.flow_by_weekday),
        (0, "Mon", 4, 50.0, 4.63),
        (1, "Tue", 1, 0.0, 1.0),
        (6, "Sun", 1, 0.0, 4.25),
    )
    assert_rows(
        ask(reporting.network_flow_monthly),
        (MARCH, 4, 2, 2, 50.0, 4.19, False),
        (APRIL, 2, 0, 1, 0.0, 3.5, True),
    )
    assert_rows(
        ask(reporting.department_flow_monthly).filter("department = 'ER'"),
        (MARCH, "ER", 3, 2, 2, 4.17, 20500, 400),
        (APRIL, "ER", 1, 1, 0, 1.0, 25000, 25000),
    )


def test_revenue_groups_by_billing_month_and_watchlist_threshold_is_inclusive(ask):
    assert_rows(
        ask(reporting.revenue_realization_monthly),
        (MARCH, 2, 5500, 400, 400, 0, 0, 5100, 7.3, 92.7),
        (APRIL, 3, 49500, 1600, 0, 30000, 19500, 18000, 0.0, 36.4),
        (MAY, 1, 25000, 25000, 25000, 0, 0, 0, 100.0, 0.0),
    )
    assert_rows(
        ask(reporting.pending_claims_watchlist),
        (1, 4, "General", "Orvexa", 30000, day(36)),
    )
    assert_rows(
        ask(reporting.high_risk_worklist).select("visit_id", "age_band"),
        (2, "35-49"),
        (3, "65+"),
    )


def test_capture_floor_approved_amount_and_date_reports(ask):
    assert_rows(
        ask(exploration.capture_floor_analysis),
        ("billed_amount", 500.0, 1, 16.667, 4500.0, 16.67, 10000.0),
        ("length_of_stay_hours", 0.5, 1, 16.667, 1.0, 16.67, 3.125),
    )
    assert_rows(
        ask(exploration.status_vs_approved),
        ("Paid", 3, 2, 1, 2, 33.33, 66.67, 0.9, 0.141, 0.8, 1.0),
        ("Pending", 1, 1, 0, 1, 0.0, 100.0, 0.003, None, 0.003, 0.003),
        ("Rejected", 2, 2, 0, 0, 0.0, 0.0, 0.05, 0.071, 0.0, 0.1),
    )
    assert_rows(
        ask(exploration.temporal_consistency),
        ("billing_after_visit", 4, 66.67),
        ("billing_before_visit", 1, 16.67),
        ("billing_on_visit", 1, 16.67),
        ("lag_mean", None, 11.0),
        ("lag_over_30_days", 1, 16.67),
        ("lag_std", None, 15.21),
        ("visit_before_registration", 1, 16.67),
    )
    assert_rows(
        ask(exploration.date_field_monthly),
        (FEBRUARY, 0, 0, 4),
        (MARCH, 4, 2, 2),
        (APRIL, 2, 3, 0),
        (MAY, 0, 1, 0),
    )


def test_outcome_drift_for_network_and_department_without_rejections(ask):
    def compute_psi(reference, current):
        return sum(
            (c / sum(current) - r / sum(reference))
            * math.log(c / sum(current) * sum(reference) / r)
            for r, c in zip(reference, current)
        )

    assert_rows(
        ask(monitoring.outcome_drift).filter(
            "visit_month = '2024-04-01' AND department IS DISTINCT FROM 'General'"
        ),
        (
            APRIL,
            None,
            2,
            0.5,
            True,
            "<5k",
            True,
            0.0,
            1 / 3,
            compute_psi([3.5, 1.5, 2.5], [2.5, 0.5, 0.5]),
            True,
        ),
        (
            APRIL,
            "ER",
            1,
            0.0,
            False,
            None,
            False,
            0.0,
            0.5,
            compute_psi([2.5, 0.5, 2.5], [1.5, 0.5, 0.5]),
            True,
        ),
    )
