"""Batch scoring: validate requests, derive inputs, predict, apply the threshold and log each request once."""

from __future__ import annotations

import logging
import time
import uuid
from dataclasses import dataclass
from enum import StrEnum
from functools import partial, reduce
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    isnotnull,
    lit,
    map_from_arrays,
    size,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from careledger.domain import CLAIM_OUTCOME, MODELS, KnownValues
from careledger.functions import utc
from careledger.functions.lists import lookup, alias_columns
from careledger.models.classifier import probability_columns
from careledger.models.store import Deployment
from careledger.operators.ordered import with_row_index
from careledger.operators.request_history import with_stored_history
from careledger.operators.requests import (
    derive_model_inputs,
    get_invalid_requests,
    serialize_payload,
    get_valid_requests,
    validate_requests,
    with_default_history,
)
from careledger.runtime import checkpoint, run_with_cleanup, run_in_parallel
from careledger.sources.batch_table import BatchTable
from careledger.sources.releases import ReleaseStore
from careledger.sources.tables import Records, write_table

# The route names under which each model's predictions are logged.
ENDPOINTS = {"A": "/predict/visit-risk", "B": "/predict/claim-outcome"}

logger = logging.getLogger(__name__)


class LogDetail(StrEnum):
    """Level of detail logged per request. Payloads contain patient data, which some sites cannot retain."""

    FULL = "full"
    NO_PAYLOADS = "no-payloads"
    OFF = "off"


def publish_validation_results(
    requests: DataFrame, known: KnownValues, output_dir: str
) -> DataFrame:
    """Publish valid and invalid requests to separate tables without scoring, and return the invalid ones."""
    spark = requests.sparkSession
    validated_df = checkpoint(validate_requests(requests, known))
    with ReleaseStore(spark, output_dir).publish() as release_dir:
        invalid_df, _ = run_in_parallel(
            spark,
            partial(
                write_table,
                get_invalid_requests(validated_df),
                release_dir,
                "refused_requests",
            ),
            partial(
                write_table,
                get_valid_requests(validated_df),
                release_dir,
                "valid_requests",
            ),
        )
    return invalid_df


@dataclass(frozen=True)
class BatchPredictions:
    """The scored and invalid requests of one batch, with the elapsed scoring time."""

    scored: DataFrame
    refused: DataFrame
    seconds: float

    def by_request(self) -> DataFrame:
        """Return one row per request, with a probability column for every class of either model."""
        probabilities = [
            probability_columns(spec, col("model") == key)
            for key, spec in MODELS.items()
        ]
        scored_df = self.scored.select(
            "request_id",
            "model",
            lit("scored").alias("outcome"),
            array_join("defaults_applied", ",").alias("defaults_applied"),
            "predicted_class",
            *[column for columns in probabilities for column in columns],
            "threshold",
            "decision_action",
        )
        invalid_df = self.refused.select(
            "request_id", "model", lit("refused").alias("outcome")
        )
        return scored_df.unionByName(invalid_df, allowMissingColumns=True)


def _materialize_validated_requests(
    requests: DataFrame, known: KnownValues
) -> DataFrame:
    """Validate and checkpoint requests, since each model and the invalid-request output reuse them.

    The request body is kept only for invalid requests, as valid ones no longer need it.
    """
    invalid_body = when(size("errors") > 0, col("request_body"))
    return checkpoint(
        validate_requests(requests, known).withColumn("request_body", invalid_body)
    )


def predict_requests(
    requests: DataFrame, deployment: Deployment, history: Records | None = None
) -> BatchPredictions:
    """Score the valid requests. A claim is sent to review if its rejection probability reaches the threshold.

    Missing history fields are looked up in `history` if provided; otherwise no prior history is assumed.
    """
    start_time = time.perf_counter()
    validated_df = _materialize_validated_requests(requests, deployment.known_values)
    valid_df = (
        get_valid_requests(validated_df)
        .drop("request_body")
        .withColumn("request_payload", serialize_payload())
    )
    if history:
        inputs = derive_model_inputs(
            run_with_cleanup(
                partial(with_stored_history, valid_df, history), checkpoint
            )
        )
    else:
        inputs = derive_model_inputs(with_default_history(valid_df))
    predictions = reduce(
        DataFrame.unionByName,
        (
            model.classifier.predict(inputs.filter(col("model") == key))
            for key, model in deployment.models.items()
        ),
    )
    threshold = when(col("model") == CLAIM_OUTCOME.key, deployment.threshold)
    action = when(col("p_costly") >= threshold, "review").when(
        threshold.isNotNull(), "submit"
    )
    scored_df = predictions.select(
        *(
            "request_id",
            "received_at",
            "model",
            "client_host",
            "visit_id",
            "request_payload",
        ),
        *("defaults_applied", "predicted_class", "probabilities", "p_costly"),
        threshold.alias("threshold"),
        action.alias("decision_action"),
    )
    return BatchPredictions(
        checkpoint(scored_df),
        get_invalid_requests(validated_df),
        time.perf_counter() - start_time,
    )


def build_log_rows(
    scored_df: DataFrame, deployment: Deployment, latency_ms: float
) -> DataFrame:
    """Add all prediction log columns except `id` to the scored requests."""
    model = col("model")
    entries = deployment.config["models"]
    decision = {
        "action": col("decision_action"),
        "flagged_for_review": col("decision_action") == "review",
        "p_rejected": col("p_costly"),
        "threshold": col("threshold"),
        "threshold_version": entries[CLAIM_OUTCOME.key]["threshold_version"],
    }
    classes = lookup(model, {key: entry["classes"] for key, entry in entries.items()})
    return scored_df.withColumns(
        {
            "ts": col("received_at"),
            "endpoint": lookup(model, ENDPOINTS),
            "model_version": lookup(
                model, {key: entry["model_version"] for key, entry in entries.items()}
            ),
            "feature_spec_version": lit(deployment.config["feature_spec_version"]),
            "serving_version": lit(deployment.config["serving_version"]),
            "operating_threshold": col("threshold"),
            "probabilities": to_json(map_from_arrays(classes, "probabilities")),
            "decision": when(
                isnotnull("threshold"), to_json(struct(*alias_columns(decision)))
            ),
            "defaults_applied": to_json("defaults_applied"),
            "latency_ms": lit(latency_ms),
        }
    )


class _ReceivedTimeRange(NamedTuple):
    """The minimum and maximum `received_at` of a batch, in epoch microseconds."""

    first: int
    last: int

    @classmethod
    def of(cls, requests: DataFrame) -> _ReceivedTimeRange:
        received_micros = unix_micros("received_at")
        return cls(
            *(
                bound or 0
                for bound in requests.agg(
                    F.min(received_micros), F.max(received_micros)
                ).first()
            )
        )

    def may_repeat(self, metadata: dict) -> bool:
        """Return whether a stored batch overlaps this time range. Assume it does if its metadata has no range."""
        stored_range = _ReceivedTimeRange(*metadata.get("arrivals", self))
        return stored_range.first <= self.last and self.first <= stored_range.last


def _exclude_stored_requests(
    df: DataFrame, time_range: _ReceivedTimeRange, table: BatchTable, ts_col: str
) -> DataFrame:
    """Drop requests already in `table`. Duplicates share a received timestamp, so only `time_range` is scanned."""
    parts = table.parts(time_range.may_repeat)
    if not parts:
        return df
    start = timestamp_micros(lit(time_range.first))
    end = timestamp_micros(lit(time_range.last))
    return df.join(
        table.read(parts).filter(col(ts_col).between(start, end)),
        "request_id",
        "left_anti",
    )


class ScoringStore:
    """The prediction log and invalid-request tables in one directory, both deduplicated by request ID."""

    def __init__(
        self, spark: SparkSession, folder: str, detail: LogDetail = LogDetail.FULL
    ) -> None:
        self.log = BatchTable(spark, f"{folder}/prediction_log", "prediction_log")
        self.refusals = BatchTable(
            spark, f"{folder}/refused_requests", "refused_requests"
        )
        self._detail = detail

    def _redacted(self, df: DataFrame, payload_col: str) -> DataFrame:
        return (
            df
            if self._detail is LogDetail.FULL
            else df.withColumn(payload_col, lit(None))
        )

    def add_refusals(self, predictions: BatchPredictions, batch_id: str) -> None:
        if self._detail is LogDetail.OFF:
            return
        time_range = _ReceivedTimeRange.of(predictions.refused)
        new_df = _exclude_stored_requests(
            predictions.refused, time_range, self.refusals, "received_at"
        )
        self.refusals.append(
            self._redacted(new_df, "request_body"), batch_id, arrivals=time_range
        )

    def add_predictions(
        self, predictions: BatchPredictions, deployment: Deployment, batch_id: str
    ) -> None:
        """Log new predictions. Latency is the batch scoring time, since every request waits for the whole batch."""
        if self._detail is LogDetail.OFF:
            return
        time_range = _ReceivedTimeRange.of(predictions.scored)
        first_id = self.log.first_free_id()
        indexed_df = with_row_index(
            _exclude_stored_requests(predictions.scored, time_range, self.log, "ts"),
            "id",
        )
        df = build_log_rows(
            indexed_df, deployment, 1000 * predictions.seconds
        ).withColumn("id", col("id") + first_id)
        self.log.append(
            self._redacted(df, "request_payload"),
            batch_id,
            utc.utc_month("ts"),
            arrivals=time_range,
        )


@dataclass(frozen=True)
class ScoringRun:
    """Per-request scoring results and the logging error, if any."""

    answers: DataFrame
    log_error: Exception | None


def score_requests(
    requests: DataFrame,
    deployment: Deployment,
    output_dir: str,
    history: Records | None = None,
    detail: LogDetail = LogDetail.FULL,
) -> ScoringRun:
    """Score and log a batch of requests. Scores are returned even if the prediction log is unavailable."""
    spark = requests.sparkSession
    predictions = predict_requests(requests, deployment, history)
    store = ScoringStore(spark, output_dir, detail)
    batch_id = uuid.uuid4().hex

    def try_log_predictions() -> Exception | None:
        try:
            store.add_predictions(predictions, deployment, batch_id)
        except (OSError, Py4JError, PySparkException) as error:
            logger.error(
                "predictions were not logged; running the batch again will log them: %s",
                error,
            )
            return error
        return None

    log_error, _ = run_in_parallel(
        spark, try_log_predictions, lambda: store.add_refusals(predictions, batch_id)
    )
    return ScoringRun(predictions.by_request(), log_error)
