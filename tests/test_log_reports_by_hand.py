"""Test the prediction log and drift reports against hand-computed expected values."""

from __future__ import annotations

import json
import math
from datetime import timedelta

import pytest

from careledger.functions.utc import DAY, HOUR, WEEK
from careledger.queries import evaluation, monitoring, serving
from tests.comparing import assert_rows
from tests.rows import (
    NOON,
    make_request_body,
    claim,
    write_data_dir,
    day,
    make_log_row,
    make_override,
    patient,
    make_drift_reading,
    visit,
)

ONE_MICROSECOND = timedelta(microseconds=1)
REVIEW, SUBMIT = (json.dumps({"action": action}) for action in ("review", "submit"))

# Visit 0 starts the train split. The others are test visits, ten days apart; each rejection loses 10,000 in revenue.
REJECTED, PAID, PENDING = 1, 2, 3
RECORDS = {
    "patients": [patient(1)],
    "visits": [
        visit(0, risk_score="High"),
        *[
            visit(visit_id, visit_date=day(300 + 10 * visit_id))
            for visit_id in (1, 2, 3)
        ],
    ],
    "billing": [
        claim(visit_id, billed_amount=10_000, claim_status=status)
        for visit_id, status in enumerate(["Paid", "Rejected", "Paid", "Pending"])
    ],
}


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that writes RECORDS plus log, override and drift rows, then returns a query runner."""

    def write_tables(log=(), overrides=(), history=()):
        data_dir = write_data_dir(
            tmp_path,
            **RECORDS,
            prediction_log=log,
            prediction_override=overrides,
            drift_history=history,
        )
        return lambda query: query(spark, data_dir)

    return write_tables


def scored(row_id, visit_id, p_rejected, **fields):
    probabilities = {
        "Paid": (1 - p_rejected) / 2,
        "Pending": (1 - p_rejected) / 2,
        "Rejected": p_rejected,
    }
    return make_log_row(
        row_id, visit_id=visit_id, probabilities=json.dumps(probabilities), **fields
    )


def test_metrics_financial_impact_and_example_claims_for_five_predictions(given):
    run_query = given(
        [
            scored(1, REJECTED, 0.20, predicted_class="Rejected"),
            scored(2, REJECTED, 0.18),
            scored(3, PAID, 0.19),
            scored(4, PAID, 0.05, predicted_class="paid"),
            scored(5, PAID, 0.05),
            scored(6, None, 0.9),
        ]
    )
    summary = (0.6, 7 / 12, 4 / 9)
    assert_rows(
        run_query(evaluation.per_class_metrics).drop("model", "model_version"),
        ("Paid", 3, 3, 2, 2 / 3, 2 / 3, 2 / 3, 0.6, 0.6, *summary),
        ("Pending", 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, *summary),
        ("Rejected", 2, 1, 1, 1.0, 0.5, 2 / 3, 0.4, 0.2, *summary),
    )
    assert_rows(
        run_query(evaluation.confusion_at_threshold).filter(
            "by_threshold + by_label > 0"
        ),
        *[
            ("Paid", "Paid", 2, 2),
            ("Paid", "Rejected", 1, 0),
            ("Rejected", "Paid", 1, 1),
            ("Rejected", "Rejected", 1, 1),
        ],
    )
    months = 10 / 30.44
    assert_rows(
        run_query(evaluation.operating_point_summary),
        (
            19,
            5,
            2,
            2,
            1,
            0.5,
            0.5,
            20_000,
            10_000,
            4000.0,
            3000.0,
            1000.0,
            months,
            2 / months,
            48_000 / months,
        ),
    )
    assert_rows(
        run_query(monitoring.performance_drift),
        ("B", 5, 0.4, 0.5, 0.5, -0.12, True, 2 / months, 1000 / months),
    )
    assert_rows(
        run_query(evaluation.fairness_by_group).filter("group_name = 'gender'"),
        ("gender", "F", 5, 0.4, 0.4, 0.5, 1 / 3, 0.5, 0.67 / 5 - 0.4),
    )
    assert_rows(
        run_query(evaluation.illustrative_claims),
        ("caught_rejection", 1, REJECTED, "Rejected", 0.2, 10_000),
        ("clear_paid", 4, PAID, "Paid", 0.05, 10_000),
    )


def test_score_on_quantile_boundary_falls_in_lower_reliability_bin(given):
    scores = [0.1, 0.1, 0.1, 0.1, 0.4, 0.4, 0.4, 0.4, 0.9]
    run_query = given(
        [
            scored(row_id, REJECTED if row_id else PAID, score)
            for row_id, score in enumerate(scores)
        ]
    )
    expected_bins = [(0, 4, 0.1, 0.75), (3, 4, 0.4, 1.0), (7, 1, 0.9, 1.0)]
    assert_rows(
        run_query(evaluation.reliability_curve),
        *[("B", "Rejected", *bin_stats) for bin_stats in expected_bins],
    )


def test_trailing_quarter_uses_90_day_window(given):
    run_query = given(
        [
            scored(1, REJECTED, 0.19, ts=NOON - 90 * DAY),
            scored(2, PAID, 0.15, ts=NOON - DAY),
            scored(3, PAID, 0.35),
        ]
    )
    assert_rows(
        run_query(monitoring.trailing_quarter_performance),
        ((NOON - 90 * DAY).date(), 1, 1, 1.0, 0.81, False, True),
        ((NOON - DAY).date(), 2, 1, 1.0, 0.33, False, True),
        (NOON.date(), 2, 0, None, 0.15, False, True),
    )


def test_prediction_mix_drift_respects_window_boundaries_and_uses_test_split_as_reference(
    given,
):
    run_query = given(
        [
            make_log_row(1, predicted_class="Rejected"),
            make_log_row(2, predicted_class="Rejected", ts=NOON - WEEK, visit_id=PAID),
            make_log_row(3, predicted_class="Pending", ts=NOON - 2 * WEEK, visit_id=0),
            *[
                make_log_row(
                    row_id, ts=NOON - 2 * WEEK - ONE_MICROSECOND, visit_id=PAID
                )
                for row_id in (4, 5)
            ],
            make_log_row(6, predicted_class="unheard of"),
        ]
    )
    current_psi = 2 * 4 / 7 * math.log(5)
    previous_psi = sum(
        (c - r) * math.log(c / r) for c, r in ((0.2, 5 / 7), (0.6, 1 / 7), (0.2, 1 / 7))
    )
    assert_rows(
        run_query(monitoring.prediction_mix_drift),
        ("B", "Paid", 2, 0, 1.0, 0.0, 0.0, -1.0, current_psi, previous_psi),
        ("B", "Pending", 0, 0, 0.0, 1.0, 0.0, 0.0, current_psi, previous_psi),
        ("B", "Rejected", 0, 2, 0.0, 0.0, 1.0, 1.0, current_psi, previous_psi),
    )


def test_latency_percentiles_and_model_version_usage(given):
    one_year_ago = NOON.replace(year=NOON.year - 1)
    run_query = given(
        [
            make_log_row(1, latency_ms=90.0, ts=NOON - HOUR, decision=REVIEW),
            make_log_row(
                2,
                latency_ms=10.0,
                ts=NOON - HOUR + ONE_MICROSECOND,
                decision=SUBMIT,
                defaults_applied='["doctor_load_30d"]',
            ),
            make_log_row(3, latency_ms=20.0),
            make_log_row(
                4,
                latency_ms=5.0,
                ts=one_year_ago,
                endpoint="/old",
                predicted_class="Rejected",
            ),
        ]
    )
    assert_rows(
        run_query(serving.latency_percentiles),
        ("/old", 1, 5.0, 5.0, 5.0, 5.0, None, None),
        ("/predict/claim-outcome", 3, 40.0, 20.0, 83.0, 88.6, 3 / 3600, 20.0),
    )
    assert_rows(
        run_query(serving.model_version_usage).drop("model", "model_version"),
        ("Paid", 3, 0.75, 1, 1, 1, one_year_ago, NOON, True),
        ("Rejected", 1, 0.25, 0, 0, 0, one_year_ago, NOON, True),
    )


def test_audit_trail_joins_overrides_and_outcomes_use_latest_override(given):
    log = [
        make_log_row(1, visit_id=REJECTED),
        make_log_row(9, request_id="r1"),
        make_log_row(2, visit_id=PAID),
        make_log_row(3),
        make_log_row(4),
    ]
    latest_override = make_override(1, ts=NOON + HOUR)
    run_query = given(
        log,
        [
            latest_override,
            make_override(2, override_class="Paid"),
            *[make_override(n + 1, request_id=f"r{n}") for n in (2, 3, 77)],
        ],
    )
    assert_rows(run_query(serving.override_outcomes), ("B", "0.9.0", 4, 3, 3, 2, 1, 1))
    audit_df = run_query(serving.prediction_audit_trail).select("log_id", "override_id")
    assert_rows(audit_df, (1, 1), (1, 2), (2, 3), (3, 4), (4, None), (9, 1), (9, 2))


def test_review_queue_uses_latest_prediction_for_each_unresolved_claim(given):
    mistyped_payload = make_request_body(billed_amount="12", department=5)
    log = [
        scored(1, None, 0.3, decision=REVIEW),
        scored(
            2,
            None,
            0.3,
            decision=REVIEW,
            ts=NOON - HOUR,
            request_payload=mistyped_payload,
        ),
        scored(3, PENDING, 0.9, decision=REVIEW, ts=NOON - HOUR),
        scored(4, PENDING, 0.5, decision=REVIEW),
        scored(5, PENDING, 0.1, decision=SUBMIT, request_id="r3"),
        scored(6, REJECTED, 0.9, decision=REVIEW),
        scored(7, 99, 0.9, decision=REVIEW),
        scored(8, 99, 0.1, decision=SUBMIT),
    ]
    run_query = given(log, [make_override(1), make_override(2, override_class="Paid")])
    assert_rows(
        run_query(serving.claim_review_queue).drop(
            "model_version", "insurance_provider"
        ),
        ("r1", 3, None, NOON, 0.3, 16000.5, "ER", "Paid"),
        ("r2", 2, None, NOON - HOUR, 0.3, None, None, None),
        ("r4", 1, PENDING, NOON, 0.5, 16000.5, "ER", None),
    )


def test_missing_history_lookup_uses_earlier_of_request_and_stored_visit_dates(given):
    def make_request_row(row_id, visit_id, day_offset, **fields):
        return make_log_row(
            row_id,
            visit_id=visit_id,
            request_payload=make_request_body(
                visit_date=str(day(day_offset)), **fields
            ),
        )

    run_query = given(
        [
            make_request_row(1, PAID, 999),
            make_request_row(2, PENDING, 310, days_since_last_visit=None),
            make_request_row(3, None, 331),
            make_request_row(
                4,
                PENDING,
                330,
                prior_visit_count=0,
                prior_rejection_count=0,
                insurance_provider="Tavrin Health",
            ),
            make_request_row(5, PENDING, 330, prior_visit_count=10),
            make_request_row(6, PENDING, 330, age=-1),
        ]
    )
    actual_df = run_query(serving.request_history_lookup)
    assert_rows(
        actual_df.drop("visit_id", "omitted_fields"),
        ("r1", 1, 7, day(320), 2, 1, 1, 10, 0.5, 1, 2, 0.5),
        ("r2", 1, 7, day(310), 1, 1, 0, 310, 0.0, 0, 1, 0.0),
        ("r3", None, None, day(331), 0, 0, 0, None, None, 0, 4, 0.25),
        ("r4", 1, 7, day(330), 0, 1, 0, 10, None, 2, 3, 1 / 3),
        ("r5", 1, 7, day(330), 10, 1, 1, 10, 1 / 3, 2, 3, 1 / 3),
    )
    assert [
        len(row.omitted_fields.split(","))
        for row in actual_df.orderBy("request_id").collect()
    ] == [8, 8, 8, 6, 7]


def test_reports_validation_failures_by_caller_and_new_categories(given):
    invalid_payload = make_request_body(city="eskerby", age=121)
    run_query = given(
        [
            make_log_row(1, request_payload=invalid_payload, ts=NOON - DAY),
            make_log_row(2, request_payload=invalid_payload, request_id="r1"),
            make_log_row(3),
            make_log_row(4, request_payload=None),
            make_log_row(5, client_host=None),
        ]
    )
    assert_rows(
        run_query(monitoring.gate_failures_by_caller),
        (None, 1, 0, 0.0, 0, None, None, None),
        ("desk.invalid", 3, 2, 2 / 3, 2, "age_range", NOON - DAY, NOON),
    )
    assert_rows(
        run_query(monitoring.new_category_watch),
        ("city", "eskerby", 2, 1, 1, NOON - DAY, NOON),
    )


def test_drift_streaks_use_per_metric_lengths_and_active_streaks_trigger_retraining(
    given,
):
    def make_drift_series(first_id, metric_kind, interval, values):
        return [
            make_drift_reading(
                first_id + n,
                metric_kind=metric_kind,
                run_ts=NOON + n * interval,
                metric_value=value,
            )
            for n, value in enumerate(values)
        ]

    history = [
        *make_drift_series(
            10, "feature_psi", HOUR, [0.3, 0.25, 0.4, None, math.nan, 0.5, 0.1]
        ),
        *make_drift_series(20, "prediction_psi", WEEK, [0.21, 0.22]),
        *make_drift_series(30, "gate_fail_rate", DAY, [0.02, 0.02]),
    ]
    run_query = given(
        [scored(1, REJECTED, 0.05, request_payload=make_request_body(city="Newtown"))],
        history=history,
    )
    assert_rows(
        run_query(monitoring.sustained_drift_triggers).drop("model", "feature"),
        (
            12,
            "feature_psi",
            NOON + 2 * HOUR,
            NOON + 5 * HOUR,
            NOON + 5 * HOUR,
            2,
            0.5,
            False,
        ),
        (20, "prediction_psi", NOON, NOON + WEEK, NOON + WEEK, 2, 0.22, True),
    )
    firing_df = run_query(monitoring.retraining_checklist).filter("is_firing")
    assert_rows(
        firing_df,
        *[
            ("B", trigger, 1, True)
            for trigger in ("new_category", "prediction_psi", "recall")
        ],
    )


def test_drift_dashboards_summarize_three_monitoring_runs(given):
    violations = [
        {"rule": rule, "severity": "ERROR", "n_offending": n}
        for rule, n in (("b", 4), ("a", 4), ("c", 0))
    ]
    first_run, second_run, third_run = (
        {"run_id": run_id, "run_ts": NOON - age}
        for run_id, age in (("x", DAY), ("y", HOUR / 2), ("z", 0 * DAY))
    )
    run_query = given(
        history=[
            make_drift_reading(
                1,
                **first_run,
                metric_kind="perf_recall_costly",
                metric_value=0.4,
                reference_value=0.62,
                alert=True,
            ),
            make_drift_reading(
                2,
                **first_run,
                metric_kind="gate_fail_rate",
                metric_value=0.0125,
                alert=True,
                detail=json.dumps({"by_rule": violations}),
            ),
            make_drift_reading(
                3, **second_run, metric_value=0.05, band="moderate", window_n=199
            ),
            make_drift_reading(4, **third_run, metric_value=0.049, band="significant"),
        ]
    )
    assert_rows(
        run_query(monitoring.drift_run_status).drop("model", "run_ts"),
        ("x", 200, 2, 2, 0, 0, 1, 1, "ALERT", False, None),
        ("y", 199, 1, 0, 0, 0, 0, 0, "WARN", True, 23.5),
        ("z", 200, 1, 0, 0, 0, 0, 0, "OK", False, 0.5),
    )
    assert_rows(
        run_query(monitoring.drift_dashboard_status),
        ("B", "z", NOON, 0, False, 0.0125, 0.4, "a", 4, 2, 3),
    )
    series_df = run_query(monitoring.drift_metric_series).select(
        "id", "series_name", "point_value"
    )
    assert_rows(
        series_df, (1, "baseline", 0.62), (1, "recall", 0.4), (3, "unknown", 0.05)
    )
    recent_df = run_query(monitoring.recent_drift_activity).select(
        "list_name", "list_rank", "id", "metric_value", "in_last_day"
    )
    assert_rows(
        recent_df.filter("list_rank <= 2"),
        *[
            ("alerts", 1, 1, 0.4, False),
            ("alerts", 2, 2, 0.013, False),
            ("latest", 1, 4, 0.049, True),
            ("latest", 2, 3, 0.05, True),
        ],
    )
    assert_rows(
        run_query(monitoring.alerts_by_metric_kind).drop("model"),
        ("feature_psi", 2, 0, 0, 0, None),
        *[
            (kind, 1, 1, 1, 0, NOON - DAY)
            for kind in ("gate_fail_rate", "perf_recall_costly")
        ],
    )
    assert_rows(
        run_query(monitoring.latest_gate_offences)
        .select("rule_name", "n_offending")
        .filter("n_offending > 0"),
        ("a", 4),
        ("b", 4),
    )
