"""Data profiling and feature engineering queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careledger.operators import diagnostics, history, profiling
from careledger.operators.features import feature_frame, feature_sources
from careledger.operators.signal import mutual_information
from careledger.operators.splits import SplitMonths, class_balance
from careledger.plans.exploration import run_exploration
from careledger.queries.inputs import read_spine, read_repartitioned_spine
from careledger.queries.workspace import Workspace
from careledger.runtime import checkpoint, new_scratch_path, staged
from careledger.sources.tables import read_known_values


def _build_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_frame(
        checkpoint(feature_sources(read_repartitioned_spine(spark, data_dir)))
    )


def _read_history_inputs(
    spark: SparkSession, data_dir: str, key: str, *facts: str
) -> tuple[DataFrame, DataFrame]:
    """Return the visits (ID, `key` and date) without and with the `facts` columns that history features aggregate."""
    spine = checkpoint(
        read_spine(spark, data_dir).select("visit_id", key, "visit_date", *facts)
    )
    return spine.drop(*facts), spine


def exploration_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all profiles, analyses and the feature frame, and return the row count of each export."""
    spine = read_repartitioned_spine(spark, data_dir)
    known_values = read_known_values(spark, data_dir)
    return run_exploration(spine, known_values, new_scratch_path(spark, "exploration"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each spine column with exact null and distinct counts, plus its distribution or mode."""
    with staged(read_repartitioned_spine(spark, data_dir), "spine") as spine:
        return diagnostics.spine_profile(spine)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each spine column that contains nulls."""
    return profiling.missing_values(read_spine(spark, data_dir))


def feature_frame_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every feature frame column as a check before training."""
    with staged(_build_feature_frame(spark, data_dir), "feature-frame") as features_df:
        return profiling.exact_profile(features_df)


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feature frame in a single pass, with approximate distinct counts and quartiles."""
    return profiling.approximate_profile(_build_feature_frame(spark, data_dir))


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms with 60 equal-width bins for length of stay, billed amount and billing lag."""
    columns = ("length_of_stay_hours", "billed_amount", "billing_lag_days")
    return profiling.histograms(read_spine(spark, data_dir), columns)


def capture_floor_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lengths of stay and billed amounts that were clipped to a minimum value when recorded."""
    return diagnostics.capture_floors(read_spine(spark, data_dir))


def status_vs_approved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how consistent approvals and payment days are with the claim status."""
    return diagnostics.approvals_by_status(read_spine(spark, data_dir))


def temporal_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often billing and registration dates are inconsistent with the visit date."""
    return diagnostics.date_order(read_spine(spark, data_dir))


def date_field_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per month by visit date, billing date and registration date."""
    return diagnostics.monthly_date_counts(read_spine(spark, data_dir))


def feature_frame_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per visit with its targets and its context, calendar and point-in-time history features."""
    return Workspace(spark, data_dir).publish_features()


def patient_history_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patient's visits, high-risk visits and rejections before each visit date."""
    return history.with_patient_history(
        *_read_history_inputs(
            spark, data_dir, "patient_id", "is_high_risk", "is_rejected"
        )
    )


def doctor_load_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the doctor's visits in the 30 days before each visit date."""
    return history.with_doctor_load(*_read_history_inputs(spark, data_dir, "doctor_id"))


def insurer_history_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the insurer's claim count and rejection rate before each visit date."""
    return history.with_insurer_history(
        *_read_history_inputs(spark, data_dir, "insurance_provider", "is_rejected")
    )


def feature_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mutual information between each feature and target, with the level expected by chance."""
    return mutual_information(checkpoint(_build_feature_frame(spark, data_dir)))


def time_split(
    spark: SparkSession, data_dir: str, train_months: int = 9, val_months: int = 1
) -> DataFrame:
    """Return the dates, size and class balance of the train, validation and test splits. Fails if any is empty."""
    return class_balance(
        read_spine(spark, data_dir), SplitMonths(train_months, val_months)
    )
