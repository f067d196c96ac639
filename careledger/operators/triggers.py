"""Evaluation of the retraining policy's triggers in a single report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, struct

from careledger.domain import CLAIM_OUTCOME, MODELS, KnownValues
from careledger.functions import utc
from careledger.functions.lists import any_of, explode_rows, build_summary
from careledger.operators.drift_reports import sustained_breaches
from careledger.operators.gate import OPEN_CATEGORIES, is_unknown
from careledger.operators.log_windows import LAST_WEEK
from careledger.operators.outcomes import filter_claim_rows, with_outcomes
from careledger.operators.output_drift import trailing_quarter_metrics
from careledger.operators.readings import ALERT_LINES
from careledger.operators.requests import parse_payload_fields
from careledger.operators.serving_reports import MAX_MONTHS_IN_SERVICE
from careledger.sources.tables import Records

TRIGGERS = (*ALERT_LINES, "new_category", "model_age")
# The risk model flags nothing, so performance triggers apply only to the claim model.
OUTCOME_TRIGGERS = ("recall", "calibration")


def _trigger_fields(
    trigger: Column | str, is_firing: Column | bool
) -> dict[str, object]:
    return {"trigger_name": trigger, "fires": is_firing}


def _check_open_breaches(history: DataFrame) -> DataFrame:
    return sustained_breaches(history).select(
        "model", explode_rows([_trigger_fields(col("metric_kind"), col("is_open"))])
    )


def _check_latest_quarter(log_df: DataFrame, records: Records) -> DataFrame:
    latest_df = (
        trailing_quarter_metrics(with_outcomes(filter_claim_rows(log_df), records))
        .orderBy(desc("as_of_date"))
        .limit(1)
    )
    findings = explode_rows(
        _trigger_fields(name, col(f"{name}_trigger")) for name in OUTCOME_TRIGGERS
    )
    return latest_df.select(lit(CLAIM_OUTCOME.key).alias("model"), findings)


def _check_new_categories(log_df: DataFrame, known: KnownValues) -> DataFrame:
    has_new_category = any_of(is_unknown(name, known) for name in OPEN_CATEGORIES)
    recent_df = parse_payload_fields(LAST_WEEK.rows(log_df), ["model"])
    return recent_df.select(
        "model", explode_rows([_trigger_fields("new_category", has_new_category)])
    )


def _check_model_age(log_df: DataFrame) -> DataFrame:
    versions_df = log_df.groupBy("model", "model_version").agg(
        F.max("ts").alias("last"), F.min("ts").alias("first")
    )
    serving_df = versions_df.groupBy("model").agg(
        F.max(struct("last", "first")).alias("span")
    )
    is_stale = col("span.last") >= utc.add_utc_months(
        "span.first", MAX_MONTHS_IN_SERVICE
    )
    return serving_df.select(
        "model", explode_rows([_trigger_fields("model_age", is_stale)])
    )


def evaluate_retraining_triggers(
    log_df: DataFrame, history: DataFrame, records: Records, known: KnownValues
) -> DataFrame:
    """Return one row per model and trigger, with the number of `findings` currently causing it to fire.

    Findings are ongoing drift or validation gate breaches, last week's requests with an unknown category, a
    version that has been serving for a year, and poor recall or calibration over the latest trailing quarter.
    """
    check_results = (
        _check_open_breaches(history),
        _check_new_categories(log_df, known),
        _check_model_age(log_df),
        _check_latest_quarter(log_df, records),
    )

    def build_summary_row(model: str, trigger: str) -> dict[str, object]:
        finding_count = count_if(
            (col("model") == model) & (col("trigger_name") == trigger) & col("fires")
        )
        return {
            "model": model,
            "trigger_name": trigger,
            "findings": finding_count,
            "is_firing": finding_count > 0,
        }

    summary_rows = [
        build_summary_row(model, trigger) for model in MODELS for trigger in TRIGGERS
    ]
    summary_rows += [
        build_summary_row(CLAIM_OUTCOME.key, trigger) for trigger in OUTCOME_TRIGGERS
    ]
    return build_summary(reduce(DataFrame.unionByName, check_results), summary_rows)
