"""Detect drift in the predicted class distribution, and in model performance once outcomes are known."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    struct,
    try_divide,
    unix_date,
    when,
)

from careledger.domain import CLAIM_OUTCOME, DEFAULT_THRESHOLD
from careledger.functions import utc
from careledger.functions.exact import ratio_or_zero, sum_where
from careledger.functions.lists import alias_columns
from careledger.operators.economics import with_business_impact
from careledger.operators.input_drift import PSI_SMOOTHING
from careledger.operators.log_windows import get_max_timestamp
from careledger.operators.ordered import global_window
from careledger.operators.outcomes import is_costly, model_classes

# How far recall may fall below its baseline before the claim model must be retrained.
MAX_RECALL_LOSS = 0.10

# Bin edges for monitoring calibration around the review threshold.
CALIBRATION_EDGES = (0.10, 0.15, 0.20, 0.25, 0.30, 0.35)
MAX_CALIBRATION_ERROR = 0.10
QUARTER_DAYS = 90


class Benchmark(NamedTuple):
    """Baseline performance metrics for the claim model."""

    recall: float
    net_per_month: float


APPROVED_BENCHMARK = Benchmark(recall=0.62, net_per_month=250_000.0)


def is_recall_degraded(baseline: Column | float, recall: Column) -> Column:
    """Return whether recall is more than MAX_RECALL_LOSS below the baseline, or false if either is null.

    Rounding prevents floating-point error from flagging a loss of exactly MAX_RECALL_LOSS.
    """
    return coalesce(F.round(baseline - recall, 12) > MAX_RECALL_LOSS, lit(False))


def label_counts(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count log rows (`n`) per key and predicted class."""
    return log.groupBy(*keys, "predicted_class").agg(F.count("*").alias("n"))


def reference_label_counts(
    earlier_log: DataFrame, reference_visits: DataFrame
) -> DataFrame:
    """Count predictions per model and class for visits in the reference period."""
    return label_counts(
        earlier_log.join(reference_visits, "visit_id", "left_semi"), ["model"]
    )


def compare_class_mix(
    counts: DataFrame, reference_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each class's current and reference share, and the PSI of the class distribution.

    Both inputs come from `label_counts`, and `keys` must include `model`. Unknown labels are ignored.
    """
    reference = reference_counts.select(
        "model",
        col("predicted_class").alias("class_name"),
        col("n").alias("reference_n"),
    )
    joined_df = (
        counts.withColumn("class_name", explode(model_classes()))
        .groupBy(*keys, "class_name")
        .agg(
            sum_where(col("predicted_class") == col("class_name"), "n").alias(
                "current_n"
            )
        )
        .join(reference, ["model", "class_name"], "left")
        .fillna(0, ["reference_n"])
    )
    group_window = Window.partitionBy(*keys)

    def normalize(count: Column) -> Column:
        return ratio_or_zero(count, F.sum(count).over(group_window))

    reference_n = col("reference_n")
    current_n = col("current_n")
    smoothed_reference = normalize(reference_n + PSI_SMOOTHING)
    smoothed_current = normalize(current_n + PSI_SMOOTHING)
    share_cols = {
        "reference_share": normalize(reference_n),
        "current_share": normalize(current_n),
        "share_delta": normalize(current_n) - normalize(reference_n),
        "mix_psi": (smoothed_current - smoothed_reference)
        * F.log(smoothed_current / smoothed_reference),
    }
    return joined_df.withColumns(share_cols).withColumn(
        "mix_psi", F.sum("mix_psi").over(group_window)
    )


def weekly_class_mix(log: DataFrame, reference_visits: DataFrame) -> DataFrame:
    """Compare the class distribution in each of the last two weeks with earlier reference predictions."""
    start = utc.shift_timestamp(get_max_timestamp(log), -utc.WEEK)
    ts = col("ts")
    reference = reference_label_counts(log.filter(ts < start), reference_visits)
    recent_log = log.filter(ts >= utc.shift_timestamp(start, -utc.WEEK))
    # Count both weeks for every label, so a model gets previous-week rows even if that week had no predictions.
    weekly_df = recent_log.groupBy("model", "predicted_class").agg(
        count_if(ts >= start).alias("current"), count_if(ts < start).alias("previous")
    )
    active_df = weekly_df.withColumn(
        "window_n", F.sum("current").over(Window.partitionBy("model"))
    ).filter("window_n > 0")
    counts = active_df.unpivot(
        ["model", "predicted_class"], ["current", "previous"], "week", "n"
    )

    def get_week_value(week: str, column: str) -> Column:
        return F.max(when(col("week") == week, col(column)))

    aggs = {
        "reference_n": get_week_value("current", "reference_n"),
        "current_n": get_week_value("current", "current_n"),
        "reference_share": get_week_value("current", "reference_share"),
        "previous_share": get_week_value("previous", "current_share"),
        "current_share": get_week_value("current", "current_share"),
        "share_delta": get_week_value("current", "share_delta"),
        "mix_psi": get_week_value("current", "mix_psi"),
        "previous_psi": get_week_value("previous", "mix_psi"),
    }
    return (
        compare_class_mix(counts, reference, ["model", "week"])
        .groupBy("model", "class_name")
        .agg(*alias_columns(aggs))
    )


def largest_class_shifts(log: DataFrame, reference_visits: DataFrame) -> DataFrame:
    """Find the classes with the largest share increase and decrease from the reference, per model and week."""
    weekly_log = log.withColumn("week_start", utc.utc_week("ts"))
    keys = ["model", "week_start"]
    class_mix = compare_class_mix(
        label_counts(weekly_log, keys),
        reference_label_counts(log, reference_visits),
        keys,
    )
    delta = col("share_delta")
    return class_mix.groupBy(*keys).agg(
        F.sum("current_n").alias("predictions"),
        F.max("mix_psi").alias("mix_psi"),
        min_by("class_name", struct(-delta, "class_name")).alias("gaining_class"),
        F.max(delta).alias("gain"),
        min_by("class_name", struct(delta, "class_name")).alias("losing_class"),
        F.min(delta).alias("loss"),
    )


def compare_to_benchmark(
    sums: DataFrame, keys: Sequence[str], benchmark: Benchmark = APPROVED_BENCHMARK
) -> DataFrame:
    """Compare the output of `aggregate_review_sums` with a benchmark.

    The risk model does not flag rows for review, so its only metric is `costly_share`.
    """
    is_claim_model = col("model") == CLAIM_OUTCOME.key
    recall = col("recall_rate")

    def when_claim_model(value: Column, name: str) -> Column:
        return when(is_claim_model, value).alias(name)

    return with_business_impact(sums).select(
        *keys,
        col("claims").alias("matched_rows"),
        (col("costly_total") / col("claims")).alias("costly_share"),
        when_claim_model(recall, "recall_rate"),
        when_claim_model(col("precision_rate"), "precision_rate"),
        when_claim_model(recall - benchmark.recall, "recall_delta"),
        (is_claim_model & is_recall_degraded(benchmark.recall, recall)).alias(
            "recall_breach"
        ),
        when_claim_model(col("alerts_per_month"), "alerts_per_month"),
        when_claim_model(col("net_per_month"), "net_per_month"),
    )


def trailing_quarter_metrics(
    claims: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute rolling 90-day recall and calibration error for each logged date, with their retraining triggers.

    Claims are pre-aggregated by day, so the rolling window processes only one row per date.
    """
    p_costly = col("p_costly")
    is_rejected = is_costly()
    daily_aggs = {
        "quarter_rows": F.count("*"),
        "rejected_rows": count_if(is_rejected),
        "caught": count_if(is_rejected & (p_costly >= threshold)),
    }
    bins = list(enumerate(zip(CALIBRATION_EDGES, CALIBRATION_EDGES[1:])))
    for index, (low, high) in bins:
        in_bin = (p_costly >= low) & (p_costly < high)
        daily_aggs[f"rows_{index}"] = count_if(in_bin)
        daily_aggs[f"excess_{index}"] = sum_where(
            in_bin, p_costly - is_rejected.cast("int")
        )
    daily_df = claims.groupBy(utc.utc_date("ts").alias("as_of_date")).agg(
        *alias_columns(daily_aggs)
    )

    rolling_window = (
        global_window()
        .orderBy(unix_date("as_of_date"))
        .rangeBetween(1 - QUARTER_DAYS, 0)
    )
    rolling_df = daily_df.withColumns(
        {name: F.sum(name).over(rolling_window) for name in daily_aggs}
    )
    recall = try_divide("caught", "rejected_rows")
    calibration_error = greatest(
        *[F.abs(try_divide(f"excess_{index}", f"rows_{index}")) for index, _ in bins]
    )
    return rolling_df.select(
        "as_of_date",
        "quarter_rows",
        "rejected_rows",
        recall.alias("recall_rate"),
        calibration_error.alias("calibration_error"),
        is_recall_degraded(APPROVED_BENCHMARK.recall, recall).alias("recall_trigger"),
        coalesce(
            F.round(calibration_error, 9) > MAX_CALIBRATION_ERROR, lit(False)
        ).alias("calibration_trigger"),
    )
