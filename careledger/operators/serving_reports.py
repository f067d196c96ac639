"""Prediction log reports: latency, model version usage and the audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    json_array_length,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from careledger.functions import utc
from careledger.functions.json_values import decode
from careledger.operators.log_windows import get_max_timestamp
from careledger.operators.ordered import with_running_totals
from careledger.operators.outcomes import with_visit_attributes
from careledger.operators.quantiles import Quantile
from careledger.runtime import checkpoint
from careledger.sources.tables import Records

MAX_MONTHS_IN_SERVICE = 12


def latency_by_endpoint(log_df: DataFrame) -> DataFrame:
    """Compute exact latency percentiles and throughput per endpoint, plus the last-hour p95 used for alerting."""
    in_last_hour = col("ts") > utc.shift_timestamp(get_max_timestamp(log_df), -utc.HOUR)
    counts_df = log_df.groupBy("endpoint", col("latency_ms").alias("value")).agg(
        count("*").alias("n"),
        count_if(in_last_hour).alias("recent"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    request_count = F.sum("n")
    elapsed_seconds = utc.elapsed(F.min("first_ts"), F.max("last_ts"), utc.SECOND)
    at_or_above_p95 = (col("recent") > 0) & (
        col("recent_running") * 100 >= col("recent_total") * 95
    )
    return (
        with_running_totals(counts_df, ["endpoint"], ["value"], ["n", "recent"])
        .groupBy("endpoint")
        .agg(
            request_count.alias("requests"),
            (F.sum(col("value") * col("n")) / request_count).alias("mean_ms"),
            *[
                Quantile(percentile, 100).interpolated().alias(f"p{percentile}_ms")
                for percentile in (50, 95, 99)
            ],
            try_divide(request_count, elapsed_seconds).alias("throughput_rps"),
            F.min(when(at_or_above_p95, col("value"))).alias("last_hour_p95_ms"),
        )
    )


def version_usage(log_df: DataFrame) -> DataFrame:
    """Summarize predicted classes and decisions per model version, flagging versions in service for a year or more."""
    class_counts_df = (
        log_df.withColumn("action", decode("decision", "action string")["action"])
        .groupBy("model", "model_version", "predicted_class")
        .agg(
            count("*").alias("predictions"),
            count_if(col("action") == "review").alias("reviews"),
            count_if(col("action") == "submit").alias("submits"),
            count_if(json_array_length("defaults_applied") > 0).alias("with_defaults"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    version_window = Window.partitionBy("model", "model_version")
    first_ts = F.min("first_ts").over(version_window)
    last_ts = F.max("last_ts").over(version_window)
    return class_counts_df.select(
        *("model", "model_version", "predicted_class", "predictions"),
        (col("predictions") / F.sum("predictions").over(version_window)).alias(
            "class_share"
        ),
        *("reviews", "submits", "with_defaults"),
        first_ts.alias("version_first_ts"),
        last_ts.alias("version_last_ts"),
        (last_ts >= utc.add_utc_months(first_ts, MAX_MONTHS_IN_SERVICE)).alias(
            "retrain_due"
        ),
    )


def audit_trail(log_df: DataFrame, overrides_df: DataFrame) -> DataFrame:
    """Return every served prediction with its versions: one row per override of its request, or one row if none."""
    predictions_df = log_df.select(
        col("id").alias("log_id"),
        col("ts").alias("predicted_at"),
        *(
            "request_id",
            "model",
            "model_version",
            "feature_spec_version",
            "serving_version",
            "endpoint",
        ),
        *(
            "predicted_class",
            "probabilities",
            "decision",
            "operating_threshold",
            "client_host",
        ),
    )
    override_details_df = overrides_df.select(
        "request_id",
        col("id").alias("override_id"),
        col("ts").alias("overridden_at"),
        "override_class",
        col("actor").alias("override_actor"),
        col("reason").alias("override_reason"),
    )
    return predictions_df.join(override_details_df, "request_id", "left").select(
        *predictions_df.columns,
        *override_details_df.columns[1:],
        isnotnull("override_id").alias("was_overridden"),
    )


def override_outcomes(
    log_df: DataFrame, overrides_df: DataFrame, records: Records
) -> DataFrame:
    """Count overrides per model version and, where the class changed, how often the model or override was correct.

    Requests are deduplicated to their earliest log row and latest override.
    """
    sort_key = struct("ts", "id")
    first_prediction = min_by(
        struct("model", "model_version", "predicted_class", "visit_id"), sort_key
    ).alias("served")
    latest_overrides_df = overrides_df.groupBy("request_id").agg(
        max_by("override_class", sort_key).alias("override_class")
    )
    requests_df = (
        log_df.groupBy("request_id")
        .agg(first_prediction)
        .join(latest_overrides_df, "request_id", "left")
    )
    is_changed = col("override_class") != col("served.predicted_class")
    scored_df = checkpoint(
        requests_df.select(
            "request_id", "served.*", "override_class", is_changed.alias("changed")
        )
    )
    labels_df = with_visit_attributes(scored_df.filter("changed"), records).select(
        "request_id", "actual_class"
    )
    actual_class = col("actual_class")
    return (
        scored_df.join(labels_df, "request_id", "left")
        .groupBy("model", "model_version")
        .agg(
            count("*").alias("requests"),
            count("override_class").alias("overridden"),
            count_if("changed").alias("class_changed"),
            count(actual_class).alias("outcome_known"),
            count_if(actual_class == col("predicted_class")).alias("model_right"),
            count_if(actual_class == col("override_class")).alias("override_right"),
        )
    )


def with_override_sequence(overrides_df: DataFrame) -> DataFrame:
    """Number each request's overrides chronologically and flag the latest as current."""
    numbered_df = with_running_totals(
        overrides_df.withColumn("n", lit(1)), ["request_id"], ["ts", "id"], ["n"]
    )
    return numbered_df.select(
        *overrides_df.columns,
        col("n_running").cast("int").alias("override_no"),
        (col("n_running") == col("n_total")).alias("is_current"),
    )
