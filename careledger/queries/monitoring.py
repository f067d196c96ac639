"""Queries for drift monitoring, request validation and retraining triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careledger.domain import DEFAULT_THRESHOLD
from careledger.functions import utc
from careledger.operators import drift_reports, gate, input_drift, output_drift
from careledger.operators.economics import aggregate_review_sums
from careledger.operators.log_windows import LAST_WEEK
from careledger.operators.outcome_drift import monthly_outcomes
from careledger.operators.outcomes import get_window_outcomes, with_outcomes
from careledger.operators.requests import extract_payload_inputs
from careledger.operators.splits import TimeSplit
from careledger.operators.triggers import evaluate_retraining_triggers
from careledger.plans.baselines import Baseline
from careledger.plans.drift import run_drift_job, run_gate
from careledger.plans.version_drift import monitor_saved_models
from careledger.queries.inputs import (
    read_logged_claims,
    read_log,
    read_spine,
    read_repartitioned_records,
)
from careledger.queries.workspace import Workspace
from careledger.runtime import checkpoint, new_scratch_path
from careledger.sources.tables import read_known_values, read_records, read_table


def _read_last_week_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return LAST_WEEK.rows(read_log(spark, data_dir))


def _baseline(spark: SparkSession, data_dir: str) -> Baseline:
    return Baseline.of(read_repartitioned_records(spark, data_dir))


def _read_test_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = checkpoint(read_spine(spark, data_dir).select("visit_id", "visit_date"))
    return visits.filter(TimeSplit.of(visits).holds("test"))


def _read_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drift_history")


def drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring job on the last week: input drift, class distribution, request validation and performance."""
    log = read_log(spark, data_dir)
    baseline = _baseline(spark, data_dir)
    known_values = read_known_values(spark, data_dir)
    return run_drift_job(
        log, baseline, known_values, new_scratch_path(spark, "drift-report")
    ).select(
        "model",
        "metric_kind",
        "feature",
        "metric_value",
        "reference_value",
        "band",
        "alert",
        "window_n",
        "run_status",
    )


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) for last week's requests against the test split."""
    window = _read_last_week_log(spark, data_dir)
    reference = input_drift.PsiReference.of(_baseline(spark, data_dir).inputs)
    counts = reference.bucket_counts(
        extract_payload_inputs(window, ["model"]), ["model"]
    )
    return reference.psi(counts, window.select("model").distinct())


def feature_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact Kolmogorov-Smirnov test per numeric feature on last week's requests against the test split."""
    window = _read_last_week_log(spark, data_dir)
    reference = _baseline(spark, data_dir).inputs
    inputs = extract_payload_inputs(window, ["model"])
    models = window.select("model").distinct()
    return input_drift.compute_ks_test(reference, inputs, models)


def approx_weekly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the KS distance from the test split for each numeric feature and week of the log."""
    log_with_week = read_log(spark, data_dir).withColumn(
        "week_start", utc.utc_week("ts")
    )
    keys = ["model", "week_start"]
    return input_drift.approximate_ks_distances(
        _baseline(spark, data_dir).inputs,
        extract_payload_inputs(log_with_week, keys),
        keys,
    )


def prediction_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last two weeks' predicted class distribution with earlier predictions for the test period."""
    return output_drift.weekly_class_mix(
        read_log(spark, data_dir), _read_test_visits(spark, data_dir)
    )


def weekly_class_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted classes whose share rose and fell most each week, relative to the test period."""
    return output_drift.largest_class_shifts(
        read_log(spark, data_dir), _read_test_visits(spark, data_dir)
    )


def performance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare last week's recall and recovered revenue with the approved baseline."""
    outcomes = with_outcomes(
        _read_last_week_log(spark, data_dir),
        read_records(spark, data_dir),
        few_rows=True,
    )
    return output_drift.compare_to_benchmark(
        aggregate_review_sums(outcomes, ["model"], DEFAULT_THRESHOLD), ["model"]
    )


def saved_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class distribution and recall on last week's rescored requests with the saved models' test results."""
    workspace, (in_last_week, _) = Workspace(spark, data_dir), LAST_WEEK.locate(
        read_log(spark, data_dir)
    )
    window = workspace.rescore_log().log.read().filter(in_last_week)
    outcomes = get_window_outcomes(window, read_records(spark, data_dir))
    return monitor_saved_models(
        window,
        outcomes,
        workspace.deployment(),
        new_scratch_path(spark, "drift-report"),
    )


def outcome_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejection rate, its peak band, and the risk distribution against training by month and department."""
    return monthly_outcomes(read_spine(spark, data_dir))


def trailing_quarter_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each day whether trailing 90-day recall or calibration triggers retraining."""
    return output_drift.trailing_quarter_metrics(read_logged_claims(spark, data_dir))


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count last week's violations per model and rule, and report whether at most 1% of requests failed validation."""
    return run_gate(
        read_log(spark, data_dir),
        read_known_values(spark, data_dir),
        new_scratch_path(spark, "gate"),
    )


def gate_failures_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """List callers that send invalid payloads, with their first failure time and most frequently violated rule."""
    validator = gate.Gate(read_known_values(spark, data_dir))
    return gate.failures_by_caller(
        validator.check(read_log(spark, data_dir), "client_host", "ts")
    )


def new_category_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List departments, cities and insurers that appear in requests but not in the known values."""
    return gate.unknown_categories(
        read_log(spark, data_dir), read_known_values(spark, data_dir)
    )


def sustained_drift_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of drift or validation gate failure that lasted long enough to trigger retraining."""
    return drift_reports.sustained_breaches(_read_drift_history(spark, data_dir))


def retraining_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every retraining trigger for each model as of the end of the log."""
    log = read_log(spark, data_dir)
    known_values = read_known_values(spark, data_dir)
    return evaluate_retraining_triggers(
        log,
        _read_drift_history(spark, data_dir),
        read_records(spark, data_dir),
        known_values,
    )


def drift_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitoring run's status, alert counts and hours since the previous run."""
    return drift_reports.run_statuses(_read_drift_history(spark, data_dir))


def drift_dashboard_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's current monitoring status, with totals across all runs."""
    return drift_reports.dashboard_status(_read_drift_history(spark, data_dir))


def alerts_by_metric_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by metric kind, across all runs and in the last day."""
    return drift_reports.alerts_by_kind(_read_drift_history(spark, data_dir))


def latest_gate_offences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations by rule from each model's latest validation gate result."""
    return drift_reports.latest_gate_offences(_read_drift_history(spark, data_dir))


def drift_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard time series: feature drift, class distribution drift, and recall with its baseline."""
    return drift_reports.metric_series(_read_drift_history(spark, data_dir))


def recent_drift_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 alerts and 20 metric records for on-call triage."""
    return drift_reports.recent_activity(_read_drift_history(spark, data_dir))
