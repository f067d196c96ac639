"""Tests for request validation and filtering, using synthetic valid and invalid request bodies."""

from __future__ import annotations
from careledger.operators.requests import (
    assemble_inputs,
    get_valid_requests,
    validate_requests,
)
from careledger.plans import scoring
from tests.rows import (
    ABSENT,
    KNOWN_VALUES,
    make_request_body,
    collect_as_dict,
    make_request,
    table,
)


def validate_bodies(spark, bodies, model="B"):
    return validate_requests(
        table(
            spark,
            "scoring_requests",
            [make_request(body, body, model) for body in bodies],
        ),
        KNOWN_VALUES,
    )


def test_validation_errors_are_reported_per_field(spark):
    expected = {
        make_request_body(
            age="47", billed_amount=0, prior_visit_count=3.0, prior_rejection_rate=None
        ): [],
        make_request_body(age=47.5): [("age", "invalid")],
        make_request_body(age="47d"): [("age", "invalid")],
        make_request_body(billed_amount="1e999"): [("billed_amount", "invalid")],
        make_request_body(gender=None): [("gender", "invalid")],
        make_request_body(department="er"): [("department", "invalid")],
        make_request_body(visit_date="2025-02-29"): [("visit_date", "invalid")],
        make_request_body(prior_rejection_rate=1.01): [
            ("prior_rejection_rate", "invalid")
        ],
        make_request_body(city=ABSENT, City="Eskerby"): [
            ("city", "missing"),
            ("City", "unknown_field"),
        ],
        make_request_body()[:-1]: [("body", "malformed")],
    }
    assert (
        collect_as_dict(validate_bodies(spark, expected), "request_id", "errors")
        == expected
    )


def test_risk_model_rejects_post_treatment_fields(spark):
    (row,) = validate_bodies(
        spark, [make_request_body("A", billed_amount=None)], "A"
    ).collect()
    assert row.errors == [("billed_amount", "unknown_field")]


def test_missing_rejection_rate_is_derived_from_counts_and_listed_as_defaulted(spark):
    body = make_request_body(
        prior_visit_count=4, prior_rejection_count=1, doctor_load_30d=None
    )
    (row,) = assemble_inputs(
        get_valid_requests(validate_bodies(spark, [body]))
    ).collect()
    assert (
        row.prior_rejection_rate,
        row.doctor_load_30d,
        row.days_since_last_visit,
    ) == (0.25, 0, None)
    assert {"prior_rejection_rate", "doctor_load_30d"} < set(row.defaults_applied)
    assert "prior_visit_count" not in row.defaults_applied


def test_materialized_batch_keeps_body_only_for_refused_requests(spark):
    requests_df = table(
        spark,
        "scoring_requests",
        [
            make_request("valid", make_request_body()),
            make_request("refused", make_request_body(age=-1)),
        ],
    )
    validated_df = scoring._materialize_validated_requests(requests_df, KNOWN_VALUES)
    assert collect_as_dict(validated_df, "request_id", "request_body") == {
        "valid": None,
        "refused": make_request_body(age=-1),
    }
    assert collect_as_dict(get_valid_requests(validated_df), "request_id", "age") == {
        "valid": 40
    }
