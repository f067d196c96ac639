"""Queries for request validation, scoring, and the serving logs and audit records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, inline, lit

from careledger.domain import CLAIM_OUTCOME
from careledger.functions import utc
from careledger.functions.json_values import decode
from careledger.operators import requests, serving_reports
from careledger.operators.features import FRAME_COLUMNS
from careledger.operators.outcomes import with_precomputed_outcomes
from careledger.operators.request_history import with_stored_history
from careledger.plans.governance import (
    apply_log_retention,
    publish_review_queue,
    retention_report,
)
from careledger.plans.scoring import score_requests, publish_validation_results
from careledger.plans.serving_config import config_summary
from careledger.queries.inputs import read_log, read_outcomes
from careledger.queries.workspace import Workspace
from careledger.runtime import new_scratch_path
from careledger.sources.batch_table import BatchTable
from careledger.sources.tables import read_known_values, read_records, read_table


def _read_pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected requests separately, and return the rejected requests' field errors."""
    pending_requests = _read_pending_requests(spark, data_dir)
    known_values = read_known_values(spark, data_dir)
    return publish_validation_results(
        pending_requests, known_values, new_scratch_path(spark, "requests")
    ).select("request_id", inline("errors"))


def request_feature_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the model inputs for each valid request and list the history fields that used defaults."""
    validated = requests.validate_requests(
        _read_pending_requests(spark, data_dir), read_known_values(spark, data_dir)
    )
    return requests.assemble_inputs(requests.get_valid_requests(validated)).select(
        "request_id",
        "model",
        array_join("defaults_applied", ",").alias("defaults_applied"),
        *sorted(CLAIM_OUTCOME.numeric, key=FRAME_COLUMNS.index),
        *sorted(CLAIM_OUTCOME.categorical, key=FRAME_COLUMNS.index),
    )


def serving_config_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the saved models with a recomputed threshold and return a summary of the serving config."""
    workspace = Workspace(spark, data_dir)
    workspace.publish_config()
    return config_summary(spark, workspace.store.config())


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject or score each pending request, flag claims for review, and log the predictions."""
    deployment = Workspace(spark, data_dir).deployment()
    return score_requests(
        _read_pending_requests(spark, data_dir),
        deployment,
        new_scratch_path(spark, "scoring"),
    ).answers


def request_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history fields for each valid logged request, filling omitted ones from records before its visit."""
    logged_requests = requests.reconstruct_requests(read_log(spark, data_dir))
    known_values = read_known_values(spark, data_dir)
    valid_requests = requests.get_valid_requests(
        requests.validate_requests(logged_requests, known_values)
    )
    request_fields = valid_requests.select(
        "request_id",
        "visit_id",
        "visit_date",
        "insurance_provider",
        *requests.HISTORY_FIELDS,
    )
    return with_stored_history(request_fields, read_records(spark, data_dir)).select(
        *("request_id", "visit_id", "patient_id", "doctor_id", "as_of_date"),
        array_join("defaults_applied", ",").alias("omitted_fields"),
        *requests.HISTORY_FIELDS,
    )


def score_linked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the logged requests using their visit IDs and stored history, and join the new log to outcomes."""
    scoring_store = Workspace(spark, data_dir).rescore_log()
    scored = with_precomputed_outcomes(
        scoring_store.log.read(), read_outcomes(spark, data_dir), "left"
    ).select(
        *(
            "request_id",
            "model",
            col("ts").alias("received_at"),
            "visit_id",
            lit("scored").alias("outcome"),
        ),
        *("predicted_class", "p_costly", col("operating_threshold").alias("threshold")),
        decode("decision", "action string")["action"].alias("decision_action"),
        "actual_class",
    )
    rejected = scoring_store.refusals.read().select(
        *scored.columns[:4], lit("refused").alias("outcome")
    )
    return scored.unionByName(rejected, allowMissingColumns=True)


def claim_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged claims that are still pending, highest risk first and without protected attributes."""
    overrides, billing = (
        read_table(spark, data_dir, table)
        for table in ("prediction_override", "billing")
    )
    return publish_review_queue(
        read_log(spark, data_dir),
        overrides,
        billing,
        new_scratch_path(spark, "review-queue"),
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles and throughput per endpoint, including the last hour's p95."""
    return serving_reports.latency_by_endpoint(read_log(spark, data_dir))


def model_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize predictions and decisions per served model version, and flag versions in service for a year."""
    return serving_reports.version_usage(read_log(spark, data_dir))


def prediction_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every served prediction with its version lineage and any manual overrides."""
    return serving_reports.audit_trail(
        read_log(spark, data_dir), read_table(spark, data_dir, "prediction_override")
    )


def override_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each served version was overridden, and whether the model or the reviewer was correct."""
    overrides = read_table(spark, data_dir, "prediction_override")
    return serving_reports.override_outcomes(
        read_log(spark, data_dir), overrides, read_records(spark, data_dir)
    )


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 24-month retention to a copy of the log, and count removed and retained rows per model and month."""
    log = read_log(spark, data_dir)
    log_copy = BatchTable(spark, new_scratch_path(spark, "log"), "prediction_log")
    log_copy.append(log, "copy", split_by=utc.utc_month("ts"))
    apply_log_retention(log_copy)
    return retention_report(log, log_copy.read())
