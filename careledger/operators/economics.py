"""Cost and recovery metrics for reviewing flagged claims. Inputs are claim model rows in the `outcomes` schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    rint,
    sequence,
    struct,
    when,
)

from careledger.domain import (
    DAYS_PER_MONTH,
    DEFAULT_THRESHOLD_PCT,
    RECOVERY_RATE,
    REVIEW_COST,
)
from careledger.functions.exact import MONEY_TOTAL_TYPE, ratio_or_zero, sum_where
from careledger.functions.lists import alias_columns
from careledger.operators.ordered import with_row_index
from careledger.operators.outcomes import is_costly

LOWEST_THRESHOLD_PCT = 2
HIGHEST_THRESHOLD_PCT = 40

REVIEW_SUMS = (
    "claims",
    "costly_total",
    "flagged",
    "caught",
    "leakage_total",
    "leakage_caught",
)


def _net_recovered_amount() -> Column:
    """Return recovered leakage minus review cost, as a decimal so that equally good thresholds tie exactly."""
    return col("leakage_caught") * RECOVERY_RATE - col("flagged") * REVIEW_COST


def _with_review_returns(review_sums: DataFrame) -> DataFrame:
    typed_sums = review_sums.withColumns(
        {
            name: col(name).cast(MONEY_TOTAL_TYPE)
            for name in ("leakage_total", "leakage_caught")
        }
    )
    metrics = {
        "flagged_rate": ratio_or_zero("flagged", "claims"),
        "recall_rate": ratio_or_zero("caught", "costly_total"),
        "precision_rate": ratio_or_zero("caught", "flagged"),
        "leakage_recovered": (col("leakage_caught") * RECOVERY_RATE).cast("double"),
        "review_cost": (col("flagged") * REVIEW_COST).cast("double"),
        "net_recovered": _net_recovered_amount().cast("double"),
    }
    return typed_sums.withColumns(metrics)


def sweep_thresholds(claims: DataFrame) -> DataFrame:
    """Compute the `REVIEW_SUMS` and derived review metrics for each split and whole-percent threshold.

    Claims are aggregated once, by the highest threshold that still flags them. Only these aggregates, at most 101
    rows per split, are then exploded across the thresholds.
    """
    probability = least(greatest("p_costly", lit(0.0)), lit(1.0))
    nearest_pct = rint(probability * 100)
    max_threshold_pct = (
        when(probability >= nearest_pct / 100, nearest_pct)
        .otherwise(nearest_pct - 1)
        .cast("int")
    )
    score_buckets = claims.groupBy("split_name", max_threshold_pct.alias("reach")).agg(
        count("*").alias("n"),
        count_if(is_costly()).alias("rejected"),
        sum_where(is_costly(), "leakage_amount").alias("leakage"),
    )
    thresholds = sequence(lit(LOWEST_THRESHOLD_PCT), lit(HIGHEST_THRESHOLD_PCT))
    flagged = col("reach") >= col("threshold_pct")
    aggregations = {
        "claims": F.sum("n"),
        "costly_total": F.sum("rejected"),
        "flagged": sum_where(flagged, "n"),
        "caught": sum_where(flagged, "rejected"),
        "leakage_total": F.sum("leakage"),
        "leakage_caught": sum_where(flagged, "leakage"),
    }
    exploded = score_buckets.withColumn("threshold_pct", explode(thresholds))
    return _with_review_returns(
        exploded.groupBy("split_name", "threshold_pct").agg(
            *alias_columns(aggregations)
        )
    )


def best_threshold_pct(sweep: DataFrame) -> int | None:
    """Return the threshold that maximizes net recovery on the validation split, or None if that split is empty.

    Ties go to the higher threshold.
    """
    best_threshold = max_by(
        "threshold_pct", struct(_net_recovered_amount(), "threshold_pct")
    )
    return sweep.filter(col("split_name") == "val").agg(best_threshold).first()[0]


def aggregate_review_sums(
    outcomes: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Compute the `REVIEW_SUMS` and visit date range for each group at the given threshold."""
    flagged = col("p_costly") >= threshold
    costly = is_costly()
    return outcomes.groupBy(*keys).agg(
        count("*").alias("claims"),
        count_if(costly).alias("costly_total"),
        count_if(flagged).alias("flagged"),
        count_if(flagged & costly).alias("caught"),
        sum_where(costly, "leakage_amount").alias("leakage_total"),
        sum_where(flagged & costly, "leakage_amount").alias("leakage_caught"),
        F.min("visit_date").alias("first_date"),
        F.max("visit_date").alias("last_date"),
    )


def roll_up_review_sums(review_sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up the output of `aggregate_review_sums` to coarser grouping keys."""
    date_bounds = (
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return review_sums.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in REVIEW_SUMS], *date_bounds
    )


def with_business_impact(review_sums: DataFrame) -> DataFrame:
    """Add total, monthly and annualized review metrics to the output of `aggregate_review_sums`."""
    months = greatest(datediff("last_date", "first_date"), lit(1)) / DAYS_PER_MONTH
    rates = {
        "months_in_window": months,
        "alerts_per_month": col("flagged") / months,
        "net_per_month": col("net_recovered") / months,
        "recovered_per_year": col("leakage_recovered") * 12 / months,
    }
    return _with_review_returns(review_sums).withColumns(rates)


def operating_point(claims: DataFrame, threshold_pct: int | None) -> DataFrame:
    """Compute the business impact of a threshold on the test split. Pass None to use the default threshold."""
    threshold_pct = threshold_pct or DEFAULT_THRESHOLD_PCT
    review_sums = aggregate_review_sums(
        claims.filter(col("split_name") == "test"), ["split_name"], threshold_pct / 100
    )
    return with_business_impact(review_sums).select(
        lit(threshold_pct).alias("threshold_pct"),
        col("claims").alias("test_rows"),
        *("costly_total", "flagged", "caught", "recall_rate", "precision_rate"),
        *(
            "leakage_total",
            "leakage_caught",
            "leakage_recovered",
            "review_cost",
            "net_recovered",
        ),
        *("months_in_window", "alerts_per_month", "recovered_per_year"),
    )


def flag_top_n(df: DataFrame, score_column: str, n: int, flag_column: str) -> DataFrame:
    """Flag exactly the top `n` rows by score to match an alert volume, breaking ties by lowest `id`."""
    ranked = with_row_index(df, "_place", [desc(score_column), asc("id")])
    return ranked.withColumn(flag_column, col("_place") < n).drop("_place")
