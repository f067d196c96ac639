"""Department, insurer and doctor scorecards, and the high-risk worklist. All are computed from the spine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    grouping,
    rank,
    row_number,
    try_divide,
    when,
)

from careledger.functions.derived import approved_ratio
from careledger.functions.exact import MONEY_TOTAL_TYPE, percent, rounded_ratio
from careledger.operators.flow import high_risk_pct, mean_stay
from careledger.operators.ordered import rank_top_n, global_window
from careledger.operators.quantiles import MEDIAN, Quantile, rank_durations
from careledger.operators.revenue import realization_rate, rejection_rate
from careledger.operators.spine import totals, unique_patients
from careledger.runtime import checkpoint

_WORKLIST_COLUMNS = (
    "visit_id",
    "visit_date",
    "department",
    "visit_type",
    "length_of_stay_hours",
    "patient_id",
    "age",
    "age_band",
    "gender",
    "city",
    "insurance_provider",
    "chronic_flag",
    "billed_amount",
    "approved_amount",
    "claim_status",
    "payment_days",
)


def _sum_if(condition: Column, name: str) -> Column:
    return F.sum(when(condition, col(name))).alias(name)


def _department_totals(spine: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    """Compute the given totals, median length of stay and distinct patients per department in a single pass."""
    is_stay_row = col("by_patient") == 0
    counts_df = (
        spine.withColumn("value", col("length_of_stay_hours"))
        .groupingSets(
            [["department", "value"], ["department", "patient_id"]],
            "department",
            "value",
            "patient_id",
        )
        .agg(
            grouping("value").alias("by_patient"),
            count("*").alias("n"),
            *totals(*metrics),
        )
        .groupBy("department", "value")
        .agg(
            count("patient_id").alias("unique_patients"),
            *[_sum_if(is_stay_row, name) for name in ("n", *metrics)],
        )
    )
    aggs = [F.sum(name).alias(name) for name in ("unique_patients", *metrics)]
    ranked_df = rank_durations(counts_df, ["department"])
    return ranked_df.groupBy("department").agg(
        MEDIAN.rounded(2).alias("median_los_hours"), *aggs
    )


def departments(spine: DataFrame) -> DataFrame:
    """Summarize visit volume, acuity and revenue per department, ranked by high-risk share and by leakage."""
    amount_cols = ("total_billed", "total_collected", "total_leakage", "total_pending")
    count_cols = (
        "visits",
        "high_risk_visits",
        "er_visits",
        "opd_visits",
        "icu_visits",
        "rejected_claims",
    )
    duration_cols = (
        "stay_hours",
        "icu_stay_hours",
        "days_to_payment",
        "timed_payments",
    )
    scorecard_df = _department_totals(
        spine, count_cols + duration_cols + amount_cols
    ).select(
        "department",
        "visits",
        "unique_patients",
        mean_stay(),
        "median_los_hours",
        rounded_ratio("icu_stay_hours", "icu_visits", 2).alias("avg_los_hours_icu"),
        "high_risk_visits",
        high_risk_pct(1),
        *[
            percent(f"{prefix}_visits", "visits", 1).alias(f"{prefix}_pct")
            for prefix in ("er", "opd", "icu")
        ],
        *[col(name).cast(MONEY_TOTAL_TYPE) for name in amount_cols],
        realization_rate(),
        rejection_rate("visits"),
        rounded_ratio("days_to_payment", "timed_payments", 1).alias("avg_payment_days"),
    )
    rank_metrics = {"risk_rank": "high_risk_pct", "leakage_rank": "total_leakage"}
    return scorecard_df.withColumns(
        {
            name: rank().over(global_window().orderBy(desc(metric)))
            for name, metric in rank_metrics.items()
        }
    )


def insurers(spine: DataFrame) -> DataFrame:
    """Summarize claim outcomes and payments per insurer, ranked by highest rejection rate, then slowest payment."""
    amount_cols = ("total_billed", "total_collected", "total_leakage")
    count_cols = ("claims", "paid_claims", "pending_claims", "rejected_claims")
    adjudicated_ratio = when(col("is_paid") | col("is_rejected"), approved_ratio())
    days_if_paid = when(col("is_paid"), col("payment_days")).alias("value")
    counts_df = spine.groupBy("insurance_provider", days_if_paid).agg(
        *totals(*count_cols, *amount_cols, "days_to_payment"),
        count("*").alias("n"),
        F.sum(adjudicated_ratio).alias("ratio_sum"),
        count(adjudicated_ratio).alias("ratios"),
    )
    totals_df = (
        rank_durations(counts_df, ["insurance_provider"])
        .groupBy("insurance_provider")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in (*count_cols, *amount_cols, "ratio_sum", "ratios")
            ],
            rounded_ratio(F.sum("days_to_payment"), F.max("n_total"), 1).alias(
                "avg_payment_days"
            ),
            Quantile(9, 10).rounded(1).alias("p90_payment_days"),
        )
    )
    scorecard_df = totals_df.select(
        "insurance_provider",
        *count_cols,
        percent("paid_claims", "claims", 1).alias("paid_rate_pct"),
        percent("pending_claims", "claims", 1).alias("pending_rate_pct"),
        rejection_rate("claims"),
        F.round(try_divide(col("ratio_sum") * 100, "ratios"), 1).alias(
            "avg_approved_ratio_pct"
        ),
        "avg_payment_days",
        "p90_payment_days",
        *[col(name).cast(MONEY_TOTAL_TYPE) for name in amount_cols],
        realization_rate(),
    )
    sort_keys = (
        desc("rejection_rate_pct"),
        desc_nulls_first("avg_payment_days"),
        "insurance_provider",
    )
    return scorecard_df.withColumn(
        "concern_rank", row_number().over(global_window().orderBy(*sort_keys))
    )


def doctors(spine: DataFrame, top: int = 20) -> DataFrame:
    """Summarize visit volume, case mix and claim outcomes per doctor, and rank the `top` doctors by visit count.

    The number of doctors grows with the network, so only the top N are ranked and then joined back.
    """
    totals_df = spine.groupBy("doctor_id").agg(
        *totals(
            "visits",
            "high_risk_visits",
            "stay_hours",
            "total_billed",
            "rejected_claims",
        ),
        unique_patients(),
        count_distinct("department").alias("departments_covered"),
    )
    count_cols = (
        "visits",
        "unique_patients",
        "departments_covered",
        "high_risk_visits",
    )
    scorecard_df = checkpoint(
        totals_df.select(
            "doctor_id",
            *count_cols,
            mean_stay(),
            "total_billed",
            rejection_rate("visits"),
        )
    )
    top_df = rank_top_n(
        scorecard_df, [desc("visits"), "doctor_id"], top, "top_rank"
    ).select("doctor_id", "top_rank")
    return scorecard_df.join(broadcast(top_df), "doctor_id", "left")


def high_risk_visits(spine: DataFrame) -> DataFrame:
    """Return all high-risk visits with patient and claim details, newest first.

    Including `visit_id` in the sort key avoids partition skew on high-volume dates.
    """
    return (
        spine.filter("is_high_risk")
        .select(*_WORKLIST_COLUMNS)
        .orderBy(desc("visit_date"), "visit_id")
    )
