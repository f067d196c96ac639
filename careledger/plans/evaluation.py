"""Evaluation reports for signing off saved models: metrics, curves, the review threshold, and fairness."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from careledger.catalogue import require_no_leakage
from careledger.functions.lists import explode_rows, alias_columns
from careledger.models.classifier import Classifier
from careledger.operators import economics, fairness, metrics
from careledger.operators.outcomes import VISIT_ATTRIBUTES, filter_claim_rows
from careledger.operators.splits import SplitFrame
from careledger.plans.exports import export_reports
from careledger.runtime import checkpoint
from careledger.sources.releases import ReleaseStore
from careledger.sources.tables import write_table

_OUTCOME_COLUMNS = (
    "model",
    "visit_id",
    "split_name",
    "actual_class",
    "predicted_class",
    "probabilities",
    "p_costly",
    *VISIT_ATTRIBUTES,
)


def derive_threshold_pct(claim_model: Classifier, data: SplitFrame) -> int:
    """Return the review threshold with the highest validation net benefit. `data` must include `leakage_amount`."""
    return economics.best_threshold_pct(
        economics.sweep_thresholds(claim_model.outcomes(data.part("val")))
    )


def compare_calibration(models: Iterable[Classifier], df: DataFrame) -> DataFrame:
    """Compute the reliability of each model's probabilities on `df`, before and after calibration."""

    def score_both_stages(model: Classifier) -> DataFrame:
        stages = explode_rows(
            {"stage": name, "probabilities": variant.probabilities(col("margins"))}
            for name, variant in (
                ("uncalibrated", replace(model, sigmoids=None)),
                ("calibrated", model),
            )
        )
        common_columns = alias_columns(
            {"model": model.spec.key, "actual_class": col(model.spec.label)}
        )
        return model.with_margins(df, "margins").select(*common_columns, stages)

    return metrics.reliability(
        reduce(DataFrame.unionByName, map(score_both_stages, models)),
        ["model", "stage"],
    )


def run_evaluation(
    models: Iterable[Classifier], data: SplitFrame, output_dir: str
) -> DataFrame:
    """Publish the evaluation reports as the next release of `output_dir`. `data` must include `leakage_amount`.

    Returns the claim model's threshold sweep over the validation and test splits. `is_chosen` marks the
    threshold selected on the validation split.
    """
    spark, models = data.rows.sparkSession, list(models)
    require_no_leakage(*(model.spec for model in models))
    scored_dfs = (
        model.outcomes(data.part("val", "test")).select(*_OUTCOME_COLUMNS)
        for model in models
    )
    with ReleaseStore(spark, output_dir).publish() as release_dir:
        predictions_df = write_table(
            reduce(DataFrame.unionByName, scored_dfs), release_dir, "predictions"
        )
        sweep_df = checkpoint(
            economics.sweep_thresholds(filter_claim_rows(predictions_df))
        )
        chosen_pct = economics.best_threshold_pct(sweep_df)
        sweep_df = sweep_df.withColumn("is_chosen", col("threshold_pct") == chosen_pct)

        test_df = predictions_df.filter(col("split_name") == "test")
        claims_df = filter_claim_rows(test_df)
        threshold = chosen_pct / 100
        compute_group_rates = partial(
            fairness.group_rates, claims_df, fairness.flagged_from(threshold)
        )
        reports = {
            "per_class_metrics": partial(metrics.class_metrics, test_df, ["model"]),
            "confusion_counts": partial(metrics.confusion_counts, test_df, ["model"]),
            "confusion_at_threshold": partial(
                metrics.operating_confusion, claims_df, threshold
            ),
            "roc_pr_curves": partial(metrics.curves, test_df, ["model"]),
            "curve_areas": partial(metrics.curve_areas, test_df, ["model"]),
            "reliability": partial(metrics.reliability, test_df, ["model"]),
            "threshold_sweep": lambda: sweep_df,
            "business_summary": partial(
                economics.operating_point, claims_df, chosen_pct
            ),
            "fairness_by_group": compute_group_rates,
            "fairness_parity": lambda: fairness.parity(compute_group_rates()),
        }
        export_reports(spark, reports, release_dir)
    return sweep_df
