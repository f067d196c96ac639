"""Classification metrics, curves and calibration. Inputs follow the schema described in `outcomes`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    min_by,
    struct,
    when,
)

from careledger.domain import CLAIM_OUTCOME, DEFAULT_THRESHOLD
from careledger.functions.exact import ratio_or_zero, sum_where
from careledger.functions.lists import first_name_where, build_summary
from careledger.operators.ordered import with_running_totals
from careledger.operators.outcomes import explode_class_scores, is_costly, model_classes
from careledger.operators.quantiles import Quantile

SUMMARY_METRICS = ("accuracy", "balanced_accuracy", "macro_f1", "costly_recall")

# Rejection probability cutoffs for example claims: high risk at or above the first, low risk below the second.
_HIGH_RISK_THRESHOLD = 0.20
_LOW_RISK_THRESHOLD = 0.06


def confusion_counts(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return outcomes.groupBy(*keys, "actual_class", "predicted_class").agg(
        count("*").alias("n")
    )


def _per_class_metrics(confusion_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_actual, is_predicted = (
        col(name) == col("class_name") for name in ("actual_class", "predicted_class")
    )
    counts = (
        confusion_df.withColumn("class_name", explode(model_classes()))
        .groupBy(*keys, "class_name")
        .agg(
            sum_where(is_actual, "n").alias("actual_rows"),
            sum_where(is_predicted, "n").alias("predicted_rows"),
            sum_where(is_actual & is_predicted, "n").alias("hits"),
            F.sum("n").alias("all_rows"),
            bool_or(is_actual & is_costly()).alias("is_costly"),
        )
    )
    rate_cols = {
        "precision_rate": ratio_or_zero("hits", "predicted_rows"),
        "recall_rate": ratio_or_zero("hits", "actual_rows"),
        "f1": ratio_or_zero(
            col("hits") * 2, col("actual_rows") + col("predicted_rows")
        ),
        "actual_share": ratio_or_zero("actual_rows", "all_rows"),
        "predicted_share": ratio_or_zero("predicted_rows", "all_rows"),
    }
    group_window = Window.partitionBy(*keys)
    summary_cols = {
        "accuracy": F.sum("hits").over(group_window) / col("all_rows"),
        "balanced_accuracy": avg(when(col("actual_rows") > 0, col("recall_rate"))).over(
            group_window
        ),
        "macro_f1": avg("f1").over(group_window),
        "costly_recall": F.max(
            when(col("is_costly"), col("recall_rate")).otherwise(0.0)
        ).over(group_window),
    }
    return counts.withColumns(rate_cols).withColumns(summary_cols).drop("is_costly")


def class_metrics(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and shares for every class, including classes that are never predicted.

    `keys` must include `model`. Balanced accuracy is the mean recall over classes with nonzero support.
    """
    return _per_class_metrics(confusion_counts(outcomes, keys), keys).drop(
        "all_rows", "costly_recall"
    )


def summary_metrics(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group with its row count (`split_rows`) and the `SUMMARY_METRICS`."""
    return summary_metrics_from_counts(confusion_counts(outcomes, keys), keys)


def summary_metrics_from_counts(
    confusion_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute `summary_metrics` from `confusion_counts`, summing any partial counts for the same matrix cell."""
    per_class = _per_class_metrics(confusion_df, keys).withColumnRenamed(
        "all_rows", "split_rows"
    )
    return per_class.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in ("split_rows", *SUMMARY_METRICS)]
    )


def _ranked_scores(
    outcomes: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Count rows (`n`) and positives per class and distinct score, and add their running totals."""
    counts = (
        explode_class_scores(outcomes, *keys)
        .groupBy(*keys, "class_name", "score")
        .agg(count("*").alias("n"), count_if("is_positive").alias("positives"))
    )
    return with_running_totals(
        counts, [*keys, "class_name"], [order_by], ["n", "positives"]
    )


def _curve_points(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    ranked_df = _ranked_scores(outcomes, keys, desc("score"))
    negatives = {
        f"negatives{suffix}": col(f"n{suffix}") - col(f"positives{suffix}")
        for suffix in ("", "_running", "_total")
    }
    return ranked_df.withColumns(negatives).filter(
        (col("positives_total") > 0) & (col("negatives_total") > 0)
    )


def curves(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute one-vs-rest ROC and precision-recall curves, with one point per distinct score."""
    true_positives = col("positives_running")
    false_positives = col("negatives_running")
    return _curve_points(outcomes, keys).select(
        *keys,
        "class_name",
        "score",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (true_positives / col("positives_total")).alias("recall_rate"),
        (false_positives / col("negatives_total")).alias("false_positive_rate"),
        (true_positives / col("n_running")).alias("precision_rate"),
    )


def curve_areas(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC, with ties weighted 0.5, and non-interpolated average precision."""
    positives_at_score = col("positives")
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    negatives_below = (
        col("negatives_total") - col("negatives_running") + col("negatives") / 2
    )
    precision = col("positives_running") / col("n_running")
    return (
        _curve_points(outcomes, keys)
        .groupBy(*keys, "class_name")
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            (positives / F.sum("n")).alias("base_rate"),
            (F.sum(positives_at_score * negatives_below) / positives / negatives).alias(
                "roc_auc"
            ),
            (F.sum(positives_at_score * precision) / positives).alias(
                "average_precision"
            ),
        )
    )


def reliability(outcomes: DataFrame, keys: Sequence[str], bins: int = 8) -> DataFrame:
    """Compute the calibration curve: mean score and observed frequency per quantile bin.

    A score on a bin edge falls in the lower bin. Classes with fewer positives than `bins` are excluded.
    """
    ranked_df = _ranked_scores(outcomes, keys, asc("score")).filter(
        col("positives_total") >= bins
    )
    bin_index = sum(
        Quantile(step, bins).lies_below_value().cast("int") for step in range(1, bins)
    )
    return ranked_df.groupBy(*keys, "class_name", bin_index.alias("bin_no")).agg(
        F.sum("n").alias("bin_rows"),
        (F.sum(col("score") * col("n")) / F.sum("n")).alias("mean_predicted"),
        (F.sum("positives") / F.sum("n")).alias("observed_freq"),
    )


def operating_confusion(
    claims: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the claim model's confusion matrix both at the review threshold and from its predicted labels."""
    paid = col("probabilities")[0]
    pending = col("probabilities")[1]
    decision = (
        when(col("p_costly") >= threshold, "Rejected")
        .when(paid >= pending, "Paid")
        .otherwise("Pending")
    )
    counts = confusion_counts(
        claims.withColumn("operating_class", decision), ["operating_class"]
    )

    def count_rows(actual: str, column: str, assigned: str) -> Column:
        return sum_where(
            (col("actual_class") == actual) & (col(column) == assigned), "n"
        )

    cells = (
        {
            "actual_class": actual,
            "assigned_class": assigned,
            "by_threshold": count_rows(actual, "operating_class", assigned),
            "by_label": count_rows(actual, "predicted_class", assigned),
        }
        for actual in CLAIM_OUTCOME.classes
        for assigned in CLAIM_OUTCOME.classes
    )
    return build_summary(counts, cells)


def select_example_claims(claims: DataFrame, id_col: str = "id") -> DataFrame:
    """Select the most confident caught rejection, false alarm and low-risk paid claim, for model explanation."""
    p_costly = col("p_costly")
    actual = col("actual_class")
    case_name = first_name_where(
        {
            "caught_rejection": (actual == "Rejected")
            & (p_costly >= _HIGH_RISK_THRESHOLD),
            "false_alarm": (actual == "Paid") & (p_costly >= _HIGH_RISK_THRESHOLD),
            "clear_paid": (actual == "Paid") & (p_costly < _LOW_RISK_THRESHOLD),
        }
    )
    claim_struct = struct(
        *dict.fromkeys(
            (id_col, "visit_id", "actual_class", "p_costly", "billed_amount")
        )
    )
    sort_key = struct(
        when(p_costly < _LOW_RISK_THRESHOLD, p_costly).otherwise(-p_costly), id_col
    )
    return (
        claims.withColumn("case_name", case_name)
        .filter(isnotnull("case_name"))
        .groupBy("case_name")
        .agg(min_by(claim_struct, sort_key).alias("claim"))
        .select("case_name", "claim.*")
    )
