"""Synthetic test records. Each row builder returns a valid row; keyword arguments override its defaults."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from careledger.operators.spine import build_spine
from careledger.sources.schemas import SCHEMAS
from careledger.sources.tables import Records

BASE_DATE = date(2024, 3, 4)
NOON = datetime(2025, 2, 10, 12, tzinfo=UTC)

KNOWN_VALUES = {
    "department": ["ER", "General"],
    "visit_type": ["ER", "ICU", "OPD"],
    "gender": ["F", "M"],
    "city": ["Eskerby"],
    "insurance_provider": ["Tavrin Health"],
    "risk_score": ["High", "Low", "Medium"],
    "claim_status": ["Paid", "Pending", "Rejected"],
}

ABSENT = object()


def day(offset: int) -> date:
    return BASE_DATE + timedelta(days=offset)


def patient(patient_id: object, **changes: object) -> dict:
    fields = {
        "age": 40,
        "gender": "F",
        "city": "Eskerby",
        "insurance_provider": "Tavrin Health",
        "chronic_flag": 0,
    }
    return {
        "patient_id": patient_id,
        **fields,
        "registration_date": day(-100),
    } | changes


def visit(visit_id: object, patient_id: object = 1, **changes: object) -> dict:
    fields = {
        "department": "General",
        "visit_type": "OPD",
        "length_of_stay_hours": 4,
        "risk_score": "Low",
    }
    return {
        "visit_id": visit_id,
        "patient_id": patient_id,
        "visit_date": day(0),
        **fields,
        "doctor_id": 7,
    } | changes


def claim(visit_id: object, **changes: object) -> dict:
    fields = {
        "billed_amount": 1000,
        "approved_amount": None,
        "claim_status": "Paid",
        "payment_days": None,
    }
    return {
        "bill_id": visit_id,
        "visit_id": visit_id,
        **fields,
        "billing_date": day(2),
    } | changes


def make_request_body(model: str = "B", **changes: object) -> str:
    """Build a JSON request body. Set a field to `ABSENT` to omit its key."""
    fields = {
        "visit_date": "2025-01-06",
        "department": "ER",
        "visit_type": "OPD",
        "age": 40,
        "gender": "F",
    }
    fields |= {
        "city": "Eskerby",
        "insurance_provider": "Tavrin Health",
        "chronic_flag": False,
    }
    if model == "B":
        fields |= {
            "billed_amount": 16000.5,
            "length_of_stay_hours": 4,
            "risk_score": "Low",
        }
    return json.dumps(
        {
            name: value
            for name, value in (fields | changes).items()
            if value is not ABSENT
        }
    )


def make_request(
    request_id: str, body: str | None, model: str = "B", **changes: object
) -> dict:
    return {
        "request_id": request_id,
        "received_at": NOON,
        "model": model,
        "request_body": body,
    } | changes


def make_log_row(row_id: int, **changes: object) -> dict:
    fields = {
        "id": row_id,
        "ts": NOON,
        "request_id": f"r{row_id}",
        "endpoint": "/predict/claim-outcome",
        "model": "B",
    }
    fields |= {
        "model_version": "0.9.0",
        "feature_spec_version": 2,
        "serving_version": "0.9.4",
        "latency_ms": 10.0,
    }
    fields |= {
        "predicted_class": "Paid",
        "probabilities": '{"Paid": 0.6, "Pending": 0.21, "Rejected": 0.19}',
    }
    return (
        fields
        | {
            "defaults_applied": "[]",
            "request_payload": make_request_body(),
            "client_host": "desk.invalid",
        }
        | changes
    )


def make_override(row_id: int, **changes: object) -> dict:
    fields = {
        "id": row_id,
        "ts": NOON,
        "request_id": "r1",
        "model": "B",
        "original_class": "Paid",
    }
    fields |= {
        "override_class": "Rejected",
        "actor": "clerk",
        "reason": "",
        "override_source": "manual",
    }
    return fields | changes


def make_drift_reading(row_id: int, **changes: object) -> dict:
    fields = {
        "id": row_id,
        "run_ts": NOON,
        "run_id": f"run{row_id}",
        "model": "B",
        "window_n": 200,
        "alert": False,
    }
    return (
        fields
        | {
            "metric_kind": "feature_psi",
            "model_version": "0.9.0",
            "reference_window": "test",
        }
        | changes
    )


def to_raw_rows(rows: Iterable[dict], start: int = 1) -> list[dict]:
    """Convert rows to the raw extract format by casting non-null values to strings and adding line numbers."""
    string_rows = (
        {name: value if value is None else str(value) for name, value in row.items()}
        for row in rows
    )
    return [
        {"line_no": line_no, **cells}
        for line_no, cells in enumerate(string_rows, start)
    ]


def to_arrow_table(rows: Iterable[dict], schema: pa.Schema) -> pa.Table:
    def coerce_value(name: str, value: object) -> object:
        is_decimal = pa.types.is_decimal(schema.field(name).type)
        return Decimal(str(value)) if is_decimal and value is not None else value

    return pa.Table.from_pylist(
        [
            {name: coerce_value(name, value) for name, value in row.items()}
            for row in rows
        ],
        schema,
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(rows, to_arrow_schema(SCHEMAS[name])), SCHEMAS[name]
    )


def records(spark: SparkSession, *tables: list[dict]) -> Records:
    return Records(
        *(table(spark, name, rows) for name, rows in zip(Records._fields, tables))
    )


def extract(spark: SparkSession, *tables: list[dict]) -> Records:
    return Records(
        *(
            table(spark, f"raw_{name}", to_raw_rows(rows))
            for name, rows in zip(Records._fields, tables)
        )
    )


def make_spine(spark: SparkSession, *tables: list[dict]) -> DataFrame:
    return build_spine(*records(spark, *tables))


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    return dict(df.select(key_col, value_col).collect())


def write_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables and the KNOWN_VALUES category domains to `folder` as Parquet files."""
    domains = [
        {"field_name": field, "known_value": value}
        for field, values in KNOWN_VALUES.items()
        for value in values
    ]
    for name, rows in (tables | {"category_domains": domains}).items():
        pq.write_table(
            to_arrow_table(rows, to_arrow_schema(SCHEMAS[name])),
            folder / f"{name}.parquet",
        )
    return str(folder)
