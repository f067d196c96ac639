"""Synthetic edge-case rows (boundary values, ties and malformed data) appended to a copy of the source tables."""

from __future__ import annotations

import math
from datetime import timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import (
    ABSENT,
    NOON,
    to_arrow_table,
    make_request_body,
    claim,
    day,
    make_log_row,
    make_override,
    patient,
    to_raw_rows,
    make_drift_reading,
    make_request,
    visit,
)

_FIRST_ID = 9_000_000_000
_SPECIAL_CHARS_DEPARTMENT = 'Line\nbreak, "quoted"'
_EDGE_CASE_PROBABILITIES = (
    '{"Paid": 0.4, "Pending": 0.4, "Rejected": 0.07}',
    '{"Rejected": "0.9"}',
    "{}",
    '{"Rejected": 0.35}',
)

MALFORMED_BODIES = [
    make_request_body(
        age=65.0,
        chronic_flag=1,
        billed_amount="15000.00",
        prior_visit_count=4,
        prior_rejection_count=1,
    ),
    make_request_body(
        age="47",
        length_of_stay_hours=0.500004,
        billed_amount=500.006,
        prior_rejection_rate=None,
    ),
    make_request_body(
        age=121, gender=None, city=["Eskerby"], billed_amount=-0.5, chronic_flag=2
    ),
    make_request_body(
        age=ABSENT, visit_date="2025-02-30", doctor_load_30d=2.5, ward=None
    ),
    make_request_body(
        department=5,
        insurance_provider="",
        prior_rejection_rate=1.5,
        length_of_stay_hours=True,
    ),
    make_request_body(
        city={"name": "Eskerby"},
        visit_date="2025-1-6",
        billed_amount=-7,
        prior_visit_count=-1,
    ),
    "{}",
    "[]",
    "null",
    f"[{make_request_body()}]",
]


def _make_records() -> dict[str, list[dict]]:
    ages = (0, 17, 18, 34, 35, 49, 50, 64, 65, 120)
    amounts = (
        0,
        500,
        4999.99,
        5000,
        14999.99,
        15000,
        29999.99,
        30000,
        30000,
        9_999_999.99,
    )
    statuses = cycle(("Paid", "Pending", "Rejected"))
    risks = cycle(("Low", "High"))
    patients = [
        patient(_FIRST_ID + i, age=age, insurance_provider=f"Tiny {i % 3}")
        for i, age in enumerate(ages)
    ]
    visits, claims = [], []
    for i, amount in enumerate(amounts):
        key = _FIRST_ID + i
        visits.append(
            visit(
                key,
                key,
                department=_SPECIAL_CHARS_DEPARTMENT,
                length_of_stay_hours=i / 100,
                visit_date=day(300),
            )
        )
        claims.append(
            claim(
                key,
                billed_amount=amount,
                approved_amount=min(amount, 123.5),
                claim_status=next(statuses),
            )
        )
    # Skewed keys: one patient and one doctor account for a third of all visits. Date gaps include 0, 30 and 31 days.
    for i in range(100, 1100):
        key = _FIRST_ID + i
        visits.append(
            visit(
                key,
                _FIRST_ID,
                visit_date=day(i % 11 * 30 + i % 2),
                risk_score=next(risks),
            )
        )
        claims.append(
            claim(
                key,
                billed_amount=100 * (i % 400),
                claim_status=next(statuses),
                payment_days=i % 7 / 4,
            )
        )
    visits += [
        visit(_FIRST_ID + 50, _FIRST_ID, visit_date=day(-40)),
        visit(_FIRST_ID + 51, -1),
    ]
    return {
        "patients": patients,
        "visits": visits,
        "billing": [*claims, claim(_FIRST_ID + 51)],
    }


def _make_raw_extract() -> dict[str, list[dict]]:
    key = _FIRST_ID
    ages = (
        "-0.9",
        "120.99",
        "1.2e2",
        "42.",
        "+7",
        "٤٢",
        "4 2",
        "42\n",
        "1e10",
        "0x1F",
        " NaN",
        "",
    )
    dates = (
        "2024-3-5",
        "2023-02-29",
        " 2024-03-05",
        "2024-03",
        "24-03-05",
        "1500-01-01",
        "2024-03-05T00:00",
    )
    stay_hours = (
        "9999.994",
        "9999.995",
        "-0.004",
        "-0.005",
        "0.495",
        "1e-3",
        "Infinity",
    )
    return {
        "raw_patients": [
            *(patient(key + i, age=age) for i, age in enumerate(ages)),
            *(
                patient(key + 20 + i, registration_date=raw_date)
                for i, raw_date in enumerate(dates)
            ),
            patient(f"{key}.7", city="NaN"),
            patient(key + 5, city=' "padded",\r\nand broken '),
            patient(key + 5),
        ],
        "raw_visits": [
            *(
                visit(key + i, key, length_of_stay_hours=hours)
                for i, hours in enumerate(stay_hours)
            ),
            visit(key + 1, key + 1),
            visit(2**63, key),
            visit(key + 9, None),
        ],
        "raw_billing": [
            claim(key, billed_amount=-1),
            claim(key),
            claim(key, claim_status="paid"),
            claim(key, billed_amount="x"),
            claim(key + 1, bill_id=key),
            claim(key + 1),
            claim(key + 2, approved_amount="1000.004"),
            claim(key + 4, approved_amount="1000.005"),
            claim(key + 4, billed_amount=None, approved_amount=-1),
        ],
    }


def _make_prediction_log() -> list[dict]:
    rows = [
        make_log_row(
            key,
            request_payload=payload,
            visit_id=key,
            probabilities=probabilities,
            client_host=None,
        )
        for key, (payload, probabilities) in enumerate(
            zip(MALFORMED_BODIES, cycle(_EDGE_CASE_PROBABILITIES)), _FIRST_ID
        )
    ]
    retry_offsets = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(days=-3),
        timedelta(days=-7),
        timedelta(days=-20),
    ]
    rows += [
        make_log_row(
            _FIRST_ID + 20 + i,
            request_id="retried",
            ts=NOON + offset,
            request_payload=make_request_body(gender="U"),
        )
        for i, offset in enumerate(retry_offsets)
    ]
    rows.append(
        make_log_row(
            _FIRST_ID + 30,
            predicted_class="rejected",
            visit_id=_FIRST_ID,
            decision='{"action": 5}',
        )
    )
    rows.append(
        make_log_row(
            _FIRST_ID + 31,
            model="A",
            endpoint="/once",
            defaults_applied="{}",
            visit_id=_FIRST_ID + 50,
        )
    )
    return rows


def _make_drift_readings() -> list[dict]:
    values = (0.3, None, math.nan, 0.26, 0.25, 0.9, 0.1235, 0.3, 0.3)
    alert_readings = [
        make_drift_reading(
            _FIRST_ID + i,
            run_ts=NOON + timedelta(hours=i // 2),
            metric_value=value,
            alert=True,
        )
        for i, value in enumerate(values)
    ]
    gate_failure_fields = {
        "metric_kind": "gate_fail_rate",
        "feature": "x",
        "metric_value": 0.02,
        "detail": "{",
    }
    gate_readings = [
        make_drift_reading(
            _FIRST_ID + 20 + i, run_ts=NOON + offset, **gate_failure_fields
        )
        for i, offset in enumerate(
            (timedelta(0), timedelta(hours=24), timedelta(hours=24, microseconds=1))
        )
    ]
    return alert_readings + gate_readings


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    payloads = [
        *MALFORMED_BODIES,
        None,
        "",
        make_request_body()[:-1],
        make_request_body() + " trailing",
        make_request_body() * 2,
        make_request_body().replace('"', "'"),
    ]
    rows_by_table = {
        **_make_records(),
        **{
            name: to_raw_rows(rows, _FIRST_ID)
            for name, rows in _make_raw_extract().items()
        },
        "scoring_requests": [
            make_request(f"{model}{i}", payload, model)
            for i, payload in enumerate(payloads)
            for model in "ABB"
        ],
        "prediction_log": _make_prediction_log(),
        "prediction_override": [
            make_override(_FIRST_ID + i, request_id="retried") for i in range(3)
        ],
        "drift_history": _make_drift_readings(),
        "category_domains": [{"field_name": "department", "known_value": "5"}],
    }
    for name, rows in rows_by_table.items():
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([source_table, to_arrow_table(rows, source_table.schema)]),
            target_dir / f"{name}.parquet",
        )
