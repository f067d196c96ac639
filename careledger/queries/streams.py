"""Streaming jobs run as backfills: each replays a stored table as a file stream and returns the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from careledger.functions.json_values import decode
from careledger.operators.log_windows import LAST_WEEK
from careledger.operators.outcomes import decode_probabilities
from careledger.plans.baselines import Baseline
from careledger.queries.inputs import read_log, read_repartitioned_records
from careledger.queries.workspace import Workspace
from careledger.runtime import new_scratch_path
from careledger.sources.tables import read_known_values, read_table
from careledger.streaming import log_monitors
from careledger.streaming.drift_schedule import DriftSchedule, latest_runs
from careledger.streaming.patient_history import track_patient_history
from careledger.streaming.runner import replay_table
from careledger.streaming.scoring import score_request_stream


def _read_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, "prediction_log", "id")


def stream_hourly_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count served predictions per hour, model and class."""
    return log_monitors.count_hourly_predictions(
        _read_log_stream(spark, data_dir), new_scratch_path(spark, "live")
    )


def stream_gate_fail_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly validation failure rate per model, with an alert above 1%."""
    known_values = read_known_values(spark, data_dir)
    return log_monitors.watch_fail_rate(
        _read_log_stream(spark, data_dir), known_values, new_scratch_path(spark, "live")
    )


def stream_latency_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly p95 latency, with an alarm above 60 ms."""
    return log_monitors.watch_latency(
        _read_log_stream(spark, data_dir), new_scratch_path(spark, "live")
    )


def stream_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log, returning each request's earliest row and the number of times it was written."""
    deduplicated = log_monitors.drop_retried_writes(
        _read_log_stream(spark, data_dir), new_scratch_path(spark, "live")
    )
    return deduplicated.select(
        "request_id",
        "id",
        "ts",
        "model",
        "predicted_class",
        "latency_ms",
        "client_host",
        "visit_id",
        "copies",
    )


def stream_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each patient's history with effective date ranges, for enriching new requests."""
    visits = replay_table(spark, data_dir, "visits", "visit_id")
    patients = read_table(spark, data_dir, "patients")
    billing = read_table(spark, data_dir, "billing")
    return track_patient_history(
        visits, patients, billing, new_scratch_path(spark, "live")
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream and return the prediction log, which contains each valid request exactly once."""
    deployment = Workspace(spark, data_dir).deployment()
    requests = replay_table(spark, data_dir, "scoring_requests", "received_at")
    return decode_probabilities(
        score_request_stream(requests, deployment, new_scratch_path(spark, "live"))
    ).select(
        "request_id",
        col("ts").alias("received_at"),
        "model",
        "client_host",
        array_join(decode("defaults_applied", "array<string>"), ",").alias(
            "defaults_applied"
        ),
        "predicted_class",
        "p_costly",
        col("operating_threshold").alias("threshold"),
        decode("decision", "action string")["action"].alias("decision_action"),
    )


def scheduled_drift_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's summary drift metrics at six-hour intervals, after all corrections for late-arriving rows."""
    log = read_log(spark, data_dir)
    known_values = read_known_values(spark, data_dir)
    _, before_last_week = LAST_WEEK.locate(log)
    baseline = Baseline.of(read_repartitioned_records(spark, data_dir))
    monitor = DriftSchedule(
        baseline,
        log.filter(before_last_week),
        known_values,
        new_scratch_path(spark, "live"),
    )
    return latest_runs(monitor.run(_read_log_stream(spark, data_dir)))
