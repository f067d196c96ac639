"""Evaluate served models by comparing the prediction log with actual visit outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from careledger.domain import CLAIM_OUTCOME, PROTECTED_GROUPS
from careledger.models.calibration import calibrate_scores, fit_sigmoids
from careledger.models.classifier import probability_columns
from careledger.operators import economics, fairness, metrics
from careledger.operators.log_windows import LAST_WEEK
from careledger.queries.inputs import read_logged_claims, read_logged_outcomes, read_log
from careledger.runtime import checkpoint

_VERSION_KEYS = ("model", "model_version")


def _held_out_claims(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return validation and test claims, checkpointed because callers fit on one split and then score the other."""
    claims = read_logged_claims(spark, data_dir, with_splits=True).filter(
        col("split_name") != "train"
    )
    return checkpoint(claims.select("split_name", "actual_class", *columns))


def predictions_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged predictions for known visits, with the actual class, protected attributes and amounts."""
    return read_logged_outcomes(spark, data_dir, with_splits=True).select(
        *(
            "id",
            "ts",
            "model",
            "visit_id",
            "visit_date",
            "split_name",
            "actual_class",
            "predicted_class",
            "p_costly",
        ),
        *PROTECTED_GROUPS,
        *("billed_amount", "leakage_amount"),
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per served version and class, including classes that are never predicted."""
    return metrics.class_metrics(read_logged_outcomes(spark, data_dir), _VERSION_KEYS)


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each model and class."""
    return metrics.curves(read_logged_outcomes(spark, data_dir), ["model"])


def auc_and_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision per served version and class."""
    return metrics.curve_areas(read_logged_outcomes(spark, data_dir), _VERSION_KEYS)


def reliability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with observed frequency in eight quantile bins per model and class."""
    return metrics.reliability(read_logged_outcomes(spark, data_dir), ["model"])


def sigmoid_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate the test split's logged claim probabilities with sigmoids fitted on the validation split."""
    claims = _held_out_claims(spark, data_dir, "id", "probabilities")
    val_df, test_df = (
        claims.filter(col("split_name") == name) for name in ("val", "test")
    )
    sigmoids = fit_sigmoids(
        val_df, "probabilities", "actual_class", CLAIM_OUTCOME.classes
    )
    recalibrated_df = test_df.withColumn(
        "probabilities", calibrate_scores(col("probabilities"), sigmoids)
    )
    return recalibrated_df.select(
        "id", "actual_class", *probability_columns(CLAIM_OUTCOME)
    )


def confusion_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claim model's confusion matrix at the review threshold and for its predicted classes."""
    return metrics.operating_confusion(read_logged_claims(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute detection metrics, recovered leakage and review cost per split for thresholds from 2 to 40 percent."""
    return economics.sweep_thresholds(
        read_logged_claims(spark, data_dir, with_splits=True)
    ).select(
        *(
            "split_name",
            "threshold_pct",
            "flagged",
            "caught",
            "flagged_rate",
            "recall_rate",
            "precision_rate",
        ),
        *("leakage_recovered", "review_cost", "net_recovered"),
    )


def operating_point_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold that maximizes net recovery on the validation split and evaluate it on the test split."""
    claims = _held_out_claims(
        spark, data_dir, "model", "p_costly", "leakage_amount", "visit_date"
    )
    return economics.operating_point(
        claims, economics.best_threshold_pct(economics.sweep_thresholds(claims))
    )


def fairness_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claim model's selection, error and calibration rates by gender, age band, city and insurer."""
    return fairness.group_rates(
        read_logged_claims(spark, data_dir), fairness.flagged_from()
    ).drop("flagged_rows")


def fairness_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the four-fifths rule for each protected attribute, over the full log and over its last week."""
    in_last_week, _ = LAST_WEEK.locate(read_log(spark, data_dir))
    periods = when(in_last_week, lit(["all", "last_week"])).otherwise(lit(["all"]))
    claims = read_logged_claims(spark, data_dir).withColumn(
        "period_name", explode(periods)
    )
    return fairness.parity(
        fairness.group_rates(claims, fairness.flagged_from(), ["period_name"]),
        ["period_name"],
    )


def illustrative_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three test claims to explain the model: a true positive, a false positive and a low-risk paid claim."""
    claims = read_logged_claims(spark, data_dir, with_splits=True)
    return metrics.select_example_claims(claims.filter(col("split_name") == "test"))
