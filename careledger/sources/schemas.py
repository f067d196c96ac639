"""Explicit schemas for all stored tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_ID = LongType()
_MONEY = DecimalType(12, 2)
_DURATION = DecimalType(6, 2)


def _build_schema(*columns: tuple[str, DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, dtype, metadata={"comment": comment})
            for name, dtype, comment in columns
        ]
    )


PATIENTS = _build_schema(
    ("patient_id", _ID, "Unique id of a registered patient"),
    ("age", IntegerType(), "Years, 0 to 120"),
    ("gender", _TEXT, "M or F"),
    ("city", _TEXT, "Home city"),
    ("insurance_provider", _TEXT, "The insurer that receives the patient's claims"),
    ("chronic_flag", IntegerType(), "1 with a chronic condition, else 0"),
    ("registration_date", DateType(), "Unreliable: often later than the first visit"),
)

VISITS = _build_schema(
    ("visit_id", _ID, "Unique id of a visit"),
    ("patient_id", _ID, "The patient seen"),
    ("visit_date", DateType(), "The only date that can be trusted for ordering events"),
    ("department", _TEXT, "Treating department"),
    ("visit_type", _TEXT, "ER, OPD or ICU"),
    ("length_of_stay_hours", _DURATION, "Recorded with a floor of half an hour"),
    ("risk_score", _TEXT, "Low, Medium or High"),
    ("doctor_id", _ID, "Attending doctor"),
)

BILLING = _build_schema(
    ("bill_id", _ID, "Unique id of a claim"),
    ("visit_id", _ID, "The visit billed; a visit has at most one claim"),
    ("billed_amount", _MONEY, "Recorded with a floor of 500"),
    (
        "approved_amount",
        _MONEY,
        "At most the billed amount; may be missing under any status",
    ),
    ("claim_status", _TEXT, "Paid, Pending or Rejected"),
    (
        "payment_days",
        _DURATION,
        "From billing to payment; may be missing under any status",
    ),
    ("billing_date", DateType(), "Unreliable: may precede the visit"),
)

RECORD_TABLES = {"patients": PATIENTS, "visits": VISITS, "billing": BILLING}


def raw_schema(table: str) -> StructType:
    """Return a record table's raw extract schema: the source line number, then every column as a string."""
    string_fields = [StructField(name, _TEXT) for name in RECORD_TABLES[table].names]
    return StructType([StructField("line_no", _ID), *string_fields])


LOAD_REJECTS = _build_schema(
    ("source_table", _TEXT, "patients, visits or billing"),
    ("line_no", _ID, "Position of the row in its extract"),
    ("source_row", _TEXT, "The cells as received, as a JSON object"),
    ("reason", _TEXT, "The first check that the row failed"),
    ("loaded_at", TimestampType(), "When the load ran"),
)

SCORING_REQUESTS = _build_schema(
    ("request_id", _TEXT, "Repeated deliveries share it and are equal in all columns"),
    ("received_at", TimestampType(), "When the request arrived"),
    ("model", _TEXT, "A for visit risk, B for claim outcome"),
    ("client_host", _TEXT, "The caller"),
    ("request_body", _TEXT, "The text as sent; should be a JSON object"),
    (
        "visit_id",
        _ID,
        "The caller's reference to the visit; files may lack this column",
    ),
)

_FIELD_ERROR = StructType(
    [StructField("field_name", _TEXT), StructField("error_type", _TEXT)]
)

REFUSED_REQUESTS = StructType(
    [*SCORING_REQUESTS, StructField("errors", ArrayType(_FIELD_ERROR))]
)

PREDICTION_LOG = _build_schema(
    ("id", _ID, "Unique id of the write"),
    ("ts", TimestampType(), "When the prediction was asked for"),
    ("request_id", _TEXT, "Retried writes repeat it"),
    ("endpoint", _TEXT, "The route that served the request"),
    ("model", _TEXT, "A for visit risk, B for claim outcome"),
    ("model_version", _TEXT, "Version of the fitted model"),
    ("feature_spec_version", IntegerType(), "Version of the input definitions"),
    ("serving_version", _TEXT, "Version of the scoring code"),
    (
        "operating_threshold",
        DoubleType(),
        "Review threshold in force; claim model only",
    ),
    ("predicted_class", _TEXT, "The uncalibrated model's class"),
    ("probabilities", _TEXT, "JSON object from class to calibrated probability"),
    ("decision", _TEXT, "JSON object with the review decision; claim model only"),
    (
        "defaults_applied",
        _TEXT,
        "JSON array of the history fields that the caller left out",
    ),
    ("request_payload", _TEXT, "The request body"),
    ("latency_ms", DoubleType(), "Time spent scoring"),
    ("client_host", _TEXT, "The caller"),
    ("visit_id", _ID, "The caller's reference to the visit, if given"),
)

PREDICTION_OVERRIDE = _build_schema(
    ("id", _ID, "Unique id of the override"),
    ("ts", TimestampType(), "When it was made"),
    ("request_id", _TEXT, "The prediction that is overridden"),
    ("model", _TEXT, "A for visit risk, B for claim outcome"),
    ("original_class", _TEXT, "The class that was served"),
    ("override_class", _TEXT, "The class that replaces it"),
    ("actor", _TEXT, "Who decided"),
    ("reason", _TEXT, "Why, in free text"),
    ("override_source", _TEXT, "The channel it came through"),
)

DRIFT_HISTORY = _build_schema(
    ("id", _ID, "Unique id of the reading"),
    ("run_ts", TimestampType(), "When the monitor ran"),
    ("run_id", _TEXT, "Shared by all readings of one pass, across models"),
    ("model", _TEXT, "A for visit risk, B for claim outcome"),
    ("window_start", TimestampType(), "Start of the log window examined"),
    ("window_end", TimestampType(), "End of the log window examined"),
    ("window_n", LongType(), "The model's log rows in the window"),
    ("metric_kind", _TEXT, "What was measured"),
    ("feature", _TEXT, "The input or class measured, if any"),
    ("metric_value", DoubleType(), "The reading"),
    ("reference_value", DoubleType(), "Its baseline"),
    ("band", _TEXT, "The reading in words"),
    ("alert", BooleanType(), "Whether it crosses its alert line"),
    ("detail", _TEXT, "JSON object with supporting figures"),
    ("model_version", _TEXT, "The version that served the window's latest row"),
    ("reference_window", _TEXT, "Label of the data that the window was compared with"),
)

MODEL_CHANGES = _build_schema(
    ("decided_at", TimestampType(), "When the decision was made"),
    ("model", _TEXT, "A for visit risk, B for claim outcome"),
    ("decision", _TEXT, "promoted, kept or rolled_back"),
    ("version_before", _TEXT, "The version in service before"),
    ("version_after", _TEXT, "The version in service afterwards"),
    ("evidence", _TEXT, "JSON with the figures behind the decision"),
)

CATEGORY_DOMAINS = _build_schema(
    ("field_name", _TEXT, "A categorical field"),
    ("known_value", _TEXT, "One value that validation accepts for it"),
)

SCHEMAS = {
    **RECORD_TABLES,
    **{f"raw_{table}": raw_schema(table) for table in RECORD_TABLES},
    "load_rejects": LOAD_REJECTS,
    "scoring_requests": SCORING_REQUESTS,
    "refused_requests": REFUSED_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "prediction_override": PREDICTION_OVERRIDE,
    "drift_history": DRIFT_HISTORY,
    "model_changes": MODEL_CHANGES,
    "category_domains": CATEGORY_DOMAINS,
}
