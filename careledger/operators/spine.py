"""The fact table that every analysis reads: one row per visit, joined to its patient and claim."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    datediff,
    expr,
    lit,
    trunc,
    when,
)

from careledger.functions.derived import age_band

SPINE_COLUMNS = (
    "visit_id",
    "visit_date",
    "visit_month",
    "patient_id",
    "age",
    "age_band",
    "gender",
    "city",
    "insurance_provider",
    "chronic_flag",
    "registration_date",
    "department",
    "visit_type",
    "length_of_stay_hours",
    "risk_score",
    "is_high_risk",
    "doctor_id",
    "bill_id",
    "billing_date",
    "billing_month",
    "billed_amount",
    "approved_amount",
    "claim_status",
    "payment_days",
    "is_paid",
    "is_pending",
    "is_rejected",
    "collected_amount",
    "leakage_amount",
    "pending_amount",
    "billing_lag_days",
)

_AGGREGATE_EXPRESSIONS = {
    "visits": "count(*)",
    "claims": "count(*)",
    "high_risk_visits": "count_if(is_high_risk)",
    "er_visits": "count_if(visit_type = 'ER')",
    "opd_visits": "count_if(visit_type = 'OPD')",
    "icu_visits": "count_if(visit_type = 'ICU')",
    "paid_claims": "count_if(is_paid)",
    "pending_claims": "count_if(is_pending)",
    "rejected_claims": "count_if(is_rejected)",
    "stay_hours": "sum(length_of_stay_hours)",
    "icu_stay_hours": "sum(if(visit_type = 'ICU', length_of_stay_hours, null))",
    "timed_payments": "count(if(is_paid, payment_days, null))",
    "days_to_payment": "sum(if(is_paid, payment_days, null))",
    "total_billed": "sum(billed_amount)",
    "total_approved": "sum(coalesce(approved_amount, 0))",
    "total_collected": "sum(collected_amount)",
    "total_leakage": "sum(leakage_amount)",
    "total_pending": "sum(pending_amount)",
    "total_denied": "sum(if(is_rejected, billed_amount, 0))",
}


def totals(*names: str) -> list[Column]:
    """Return the named spine aggregates. All are additive, so they can be rolled up to a coarser grain."""
    return [expr(_AGGREGATE_EXPRESSIONS[name]).alias(name) for name in names]


def unique_patients() -> Column:
    return count_distinct("patient_id").alias("unique_patients")


def unpivot_dimensions(
    df: DataFrame, dimensions: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and dimension, so that all dimensions can be aggregated in a single pass."""
    cast_df = df.select(*id_columns, *[col(name).cast("string") for name in dimensions])
    return cast_df.unpivot(
        list(id_columns), list(dimensions), "dimension", "dimension_value"
    )


def revenue_split(approved: Column) -> dict[str, Column]:
    """Split a claim's billed amount into collected, leakage and pending. A null approved amount counts as 0."""
    status = col("claim_status")
    billed = col("billed_amount")
    approved_or_zero = coalesce(approved, lit(0))
    amounts = {
        "collected_amount": when(status == "Paid", approved_or_zero),
        "leakage_amount": when(
            status.isin("Paid", "Rejected"), billed - approved_or_zero
        ),
        "pending_amount": when(status == "Pending", billed),
    }
    return {
        name: amount.otherwise(0).cast("decimal(12,2)")
        for name, amount in amounts.items()
    }


def outcome_flags() -> dict[str, Column]:
    status = col("claim_status")
    return {
        "is_high_risk": col("risk_score") == "High",
        "is_paid": status == "Paid",
        "is_pending": status == "Pending",
        "is_rejected": status == "Rejected",
    }


def get_claim_outcomes(billing: DataFrame) -> DataFrame:
    """Return each visit's claim outcome columns, which the feature frame excludes to prevent target leakage."""
    leakage = revenue_split(col("approved_amount"))["leakage_amount"]
    return billing.select(
        "visit_id", "approved_amount", "payment_days", leakage.alias("leakage_amount")
    )


def join_records(
    left_df: DataFrame, right_df: DataFrame, join_key: str, is_left_small: bool
) -> DataFrame:
    """Inner join on `join_key`. With `is_left_small`, a shuffle hash join streams `right_df` without sorting it."""
    return (left_df.hint("shuffle_hash") if is_left_small else left_df).join(
        right_df, join_key
    )


def build_spine(
    patients: DataFrame, visits: DataFrame, billing: DataFrame, few_visits: bool = False
) -> DataFrame:
    """Join the record tables, dropping visits with no matching patient or claim and keeping extra visit columns.

    All three tables grow, so none gets a broadcast hint. The patient join comes first: a shared walk-in
    record can heavily skew `patient_id`, and adaptive query execution splits a skewed partition only when the
    next step shuffles anyway. The join on the unique `visit_id` then leaves the rows evenly partitioned.

    Set `few_visits` when joining a small subset of all visits; see `join_records`.
    """
    derived_columns = {
        "visit_month": trunc("visit_date", "month"),
        "billing_month": trunc("billing_date", "month"),
        "age_band": age_band(col("age")),
        **outcome_flags(),
        "billing_lag_days": datediff("billing_date", "visit_date"),
        **revenue_split(col("approved_amount")),
    }
    joined_df = join_records(
        join_records(visits, patients, "patient_id", few_visits),
        billing,
        "visit_id",
        few_visits,
    )
    extra_columns = [name for name in visits.columns if name not in SPINE_COLUMNS]
    return joined_df.withColumns(derived_columns).select(*SPINE_COLUMNS, *extra_columns)
