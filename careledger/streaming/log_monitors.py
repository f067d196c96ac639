"""Streaming monitors for the prediction log.

None of them uses a watermark, so late data is never dropped. This is affordable for the hourly aggregations
because their state grows with elapsed time rather than request volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    percentile_approx,
)

from careledger.domain import KnownValues
from careledger.functions import utc
from careledger.operators.gate import (
    MAX_FAIL_RATE,
    Gate,
    offending_requests,
    with_fail_rate,
)
from careledger.operators.log_windows import first_writes
from careledger.sources.schemas import PREDICTION_LOG
from careledger.streaming.runner import AVAILABLE_NOW, Schedule
from careledger.streaming.sinks import MergeOnReadTable, latest_by

LATENCY_ALARM_MS = 60
# Bounds the percentile's rank error to 0.1%, regardless of how the sketches are merged.
_LATENCY_ACCURACY = 1000

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

HOURLY_PREDICTIONS = MergeOnReadTable(
    "hourly_predictions",
    "hour_start timestamp, model string, predicted_class string, predictions bigint",
    latest_by("hour_start", "model", "predicted_class"),
)
HOURLY_FAIL_RATES = MergeOnReadTable(
    "hourly_fail_rates",
    "model string, hour_start timestamp, checked_rows bigint, offending_requests bigint, "
    "fail_rate double, alert boolean",
    latest_by("model", "hour_start"),
)
HOURLY_LATENCIES = MergeOnReadTable(
    "hourly_latencies",
    "hour_start timestamp, requests bigint, max_ms double, p95_ms double, alarm boolean",
    latest_by("hour_start"),
)
DISTINCT_REQUESTS = MergeOnReadTable(
    "distinct_requests",
    ", ".join(
        [
            *(
                f"{field.name} {field.dataType.simpleString()}"
                for field in PREDICTION_LOG
            ),
            "copies bigint",
        ]
    ),
    first_writes,
)


def _hour_start() -> Column:
    return utc.floor_timestamp("ts", utc.HOUR).alias("hour_start")


def count_hourly_predictions(
    log: DataFrame, output_dir: str, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    counts_df = log.groupBy(_hour_start(), "model", "predicted_class").agg(
        count("*").alias("predictions")
    )
    return HOURLY_PREDICTIONS.maintain(counts_df, output_dir, schedule)


def watch_fail_rate(
    log: DataFrame,
    known: KnownValues,
    output_dir: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Track the validation failure rate per model and hour.

    Failed request IDs are kept in state for deduplication. To avoid exhausting executor heap memory, the
    state store defaults to RocksDB unless the session already configures a provider.
    """
    conf = log.sparkSession.conf
    conf.set(
        _STATE_STORE_PROVIDER_KEY,
        conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER),
    )
    checked_df = log.filter(isnotnull("request_payload")).select(
        "model", _hour_start(), lit(False).alias("is_offender")
    )
    failed_df = offending_requests(
        Gate(known).check(log.select("*", _hour_start()), "hour_start"), "hour_start"
    )
    counts_df = (
        checked_df.union(failed_df.select("model", "hour_start", lit(True)))
        .groupBy("model", "hour_start")
        .agg(
            count_if(~col("is_offender")).alias("checked_rows"),
            count_if("is_offender").alias("offending_requests"),
        )
    )
    rates_df = with_fail_rate(counts_df).withColumn(
        "alert", col("fail_rate") > MAX_FAIL_RATE
    )
    return HOURLY_FAIL_RATES.maintain(rates_df, output_dir, schedule)


def watch_latency(
    log: DataFrame, output_dir: str, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    hourly_df = log.groupBy(_hour_start()).agg(
        count("*").alias("requests"),
        F.max("latency_ms").alias("max_ms"),
        percentile_approx("latency_ms", 0.95, _LATENCY_ACCURACY).alias("p95_ms"),
    )
    latencies_df = hourly_df.withColumn("alarm", col("p95_ms") > LATENCY_ALARM_MS)
    return HOURLY_LATENCIES.maintain(latencies_df, output_dir, schedule)


def drop_retried_writes(
    log: DataFrame, output_dir: str, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    """Deduplicate the log, keeping each request's earliest full row and its write count.

    Selecting the earliest row is order-independent, so each micro-batch is deduplicated on its own.
    This avoids streaming state, which would otherwise grow as large as the log.
    """

    def deduplicate_batch(batch_df: DataFrame, _stored_df: DataFrame) -> DataFrame:
        return first_writes(batch_df)

    return DISTINCT_REQUESTS.maintain(log, output_dir, schedule, deduplicate_batch)
