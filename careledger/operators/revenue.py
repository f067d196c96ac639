"""Revenue reports on billing, collections and claim rejections. All are computed from the spine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    when,
)

from careledger.functions.derived import BILLED_BANDS, billed_band
from careledger.functions.exact import MONEY_TOTAL_TYPE, percent
from careledger.functions.lists import build_summary
from careledger.operators.ordered import rank_top_n, global_window
from careledger.operators.spine import unpivot_dimensions, revenue_split, totals

# Rejections are reported by all of these dimensions, but only the actionable ones are ranked.
ACTIONABLE_DIMENSIONS = (
    "department",
    "insurance_provider",
    "visit_type",
    "risk_score",
    "billed_band",
)
PATIENT_DIMENSIONS = ("age_band", "gender", "chronic_flag")


def realization_rate() -> Column:
    return percent("total_collected", "total_billed", 1).alias("realization_rate_pct")


def rejection_rate(claim_count_col: str, places: int = 1) -> Column:
    return percent("rejected_claims", claim_count_col, places).alias(
        "rejection_rate_pct"
    )


def imputed_approval() -> Column:
    """Impute a missing approved amount, for reporting only: billed amount if Paid, 0 if Rejected, null if Pending."""
    status = col("claim_status")
    imputed_amount = when(status == "Paid", col("billed_amount")).when(
        status == "Rejected", 0
    )
    return coalesce("approved_amount", imputed_amount)


def monthly_realization(spine: DataFrame) -> DataFrame:
    """Compute revenue totals with realization and leakage rates by billing month."""
    rename_map = {
        "total_billed": "billed_amount",
        "total_approved": "approved_amount",
        "total_collected": "collected_amount",
        "total_pending": "pending_amount",
        "total_denied": "rejected_amount",
        "total_leakage": "leakage_amount",
    }
    monthly_df = spine.groupBy("billing_month").agg(*totals("claims", *rename_map))
    leakage_rate = percent("total_leakage", "total_billed", 1).alias("leakage_rate_pct")
    return monthly_df.select("*", realization_rate(), leakage_rate).withColumnsRenamed(
        rename_map
    )


def revenue_by_city(spine: DataFrame) -> DataFrame:
    totals_df = spine.groupBy("city").agg(
        *totals("visits", "total_billed", "total_collected", "rejected_claims")
    )
    return totals_df.select(
        "city", "visits", "total_billed", realization_rate(), rejection_rate("visits")
    )


def waterfall(spine: DataFrame) -> DataFrame:
    """Split billed revenue into collected, pending and leakage amounts, for both recorded and imputed approvals."""

    def sum_money(amount: Column) -> Column:
        return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)

    billed = col("billed_amount")
    rows = (
        {
            "basis": basis,
            "component": name.removesuffix("_amount"),
            "amount": sum_money(amount),
            "billed": sum_money(billed),
        }
        for basis, approved in (
            ("recorded", col("approved_amount")),
            ("imputed", imputed_approval()),
        )
        for name, amount in {"billed_amount": billed, **revenue_split(approved)}.items()
    )
    return (
        build_summary(spine, rows)
        .withColumn("pct_of_billed", percent("amount", "billed", 2))
        .drop("billed")
    )


def rejections_by_dimension(spine: DataFrame, top: int = 15) -> DataFrame:
    """Compute the rejection rate per dimension value and rank the `top` highest among actionable dimensions."""
    banded_df = spine.withColumn("billed_band", billed_band(col("billed_amount")))
    rates_df = (
        unpivot_dimensions(
            banded_df, ACTIONABLE_DIMENSIONS + PATIENT_DIMENSIONS, ["is_rejected"]
        )
        .groupBy("dimension", "dimension_value")
        .agg(*totals("claims", "rejected_claims"))
        .select("*", rejection_rate("claims"))
        .withColumnRenamed("rejected_claims", "rejected")
    )
    is_actionable = col("dimension").isin(*ACTIONABLE_DIMENSIONS)
    sort_keys = (desc("rejection_rate_pct"), "dimension", "dimension_value")
    rank = row_number().over(Window.partitionBy(is_actionable).orderBy(*sort_keys))
    return rates_df.withColumn("top_rank", when(is_actionable & (rank <= top), rank))


def denials_by_band(spine: DataFrame) -> DataFrame:
    """Summarize claim outcomes per billed band, including each band's share of the total denied amount."""
    aggs = totals(
        "claims",
        "rejected_claims",
        "pending_claims",
        "paid_claims",
        "total_billed",
        "total_denied",
    )
    totals_df = spine.groupBy(
        billed_band(col("billed_amount")).alias("billed_band")
    ).agg(*aggs)
    return totals_df.select(
        "billed_band",
        array_position(lit(list(BILLED_BANDS)), col("billed_band"))
        .cast("int")
        .alias("band_order"),
        "claims",
        col("rejected_claims").alias("rejected"),
        col("pending_claims").alias("pending"),
        col("paid_claims").alias("paid"),
        "total_billed",
        col("total_denied").alias("denied_billed"),
        rejection_rate("claims", 2),
        percent("pending_claims", "claims", 2).alias("pending_rate_pct"),
        percent("paid_claims", "claims", 2).alias("paid_rate_pct"),
        percent("total_denied", F.sum("total_denied").over(global_window()), 2).alias(
            "denied_share_pct"
        ),
    )


def largest_pending_claims(
    spine: DataFrame, min_billed: int = 30_000, top: int = 25
) -> DataFrame:
    """Return the `top` largest pending claims of at least `min_billed`, ranked for follow-up."""
    pending_df = spine.filter(col("is_pending") & (col("billed_amount") >= min_billed))
    output_cols = (
        "visit_id",
        "department",
        "insurance_provider",
        "billed_amount",
        "billing_date",
    )
    ranked_df = rank_top_n(
        pending_df.select(*output_cols),
        [desc("billed_amount"), "visit_id"],
        top,
        "watch_rank",
    )
    return ranked_df.select("watch_rank", *output_cols)
