"""Operational and financial reports on visits with a matching patient and claim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careledger.operators import flow, revenue, scorecards
from careledger.queries.inputs import read_spine


def visit_billing_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per visit with its patient, claim, and billed amount split into collected, leaked and pending."""
    return read_spine(spark, data_dir)


def department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, acuity and revenue per department, ranked by risk share and by revenue leakage."""
    return scorecards.departments(read_spine(spark, data_dir))


def insurer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claim outcomes and payment times per insurer, worst performers first."""
    return scorecards.insurers(read_spine(spark, data_dir))


def doctor_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visits, case mix and claim outcomes per doctor, and rank the 20 busiest."""
    return scorecards.doctors(read_spine(spark, data_dir))


def high_risk_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List high-risk visits with patient and claim details, newest first."""
    return scorecards.high_risk_visits(read_spine(spark, data_dir))


def patient_flow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, visit types, risk levels and mean length of stay by day."""
    return flow.daily_flow(read_spine(spark, data_dir))


def patient_flow_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily patient flow by week and rank the weeks by volume."""
    return flow.weekly_flow(patient_flow_daily(spark, data_dir))


def department_flow_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, patients and revenue by month and department."""
    return flow.monthly_department_flow(read_spine(spark, data_dir))


def network_flow_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network-wide patient flow by month and flag partial months."""
    return flow.monthly_network_flow(read_spine(spark, data_dir))


def flow_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, risk share and mean length of stay by day of week for shift planning."""
    return flow.weekday_flow(read_spine(spark, data_dir))


def chronic_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare visit frequency and severity between chronic and non-chronic patients."""
    return flow.utilization_by_chronic_flag(read_spine(spark, data_dir))


def length_of_stay_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median length of stay by six dimensions, with each mean's deviation from the overall mean."""
    return flow.stay_by_dimension(read_spine(spark, data_dir))


def visits_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of visit counts per patient."""
    return flow.visit_count_distribution(read_spine(spark, data_dir))


def revenue_realization_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly billed revenue into collected, pending and leaked amounts."""
    return revenue.monthly_realization(read_spine(spark, data_dir))


def revenue_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down total billed revenue by outcome, both as recorded and with missing approvals imputed."""
    return revenue.waterfall(read_spine(spark, data_dir))


def city_revenue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, realization and rejections by the patient's home city."""
    return revenue.revenue_by_city(read_spine(spark, data_dir))


def rejection_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rejection rate by eight dimensions and rank the 15 values with the highest rates."""
    return revenue.rejections_by_dimension(read_spine(spark, data_dir))


def denial_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claim outcomes by billed amount band, with each band's share of the denied amount."""
    return revenue.denials_by_band(read_spine(spark, data_dir))


def pending_claims_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 largest pending claims billed at 30,000 or more."""
    return revenue.largest_pending_claims(read_spine(spark, data_dir))
