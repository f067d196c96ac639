"""Drift monitoring on a six-hour schedule driven by the prediction log's event time.

Event time is bucketed into six-hour slots, numbered from the epoch. Tick `t` occurs at the start of slot `t` and
evaluates a sliding window of the previous 28 slots. Each log row is read and parsed once into per-slot aggregates.
Runs only roll up those aggregates, so overlapping windows add no per-row cost. The distance test cannot be
computed from aggregates and never affects run status, so it is left to the on-demand drift job.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    unix_seconds,
    when,
)

from careledger.domain import DEFAULT_THRESHOLD, KnownValues
from careledger.functions import utc
from careledger.functions.lists import explode_rows
from careledger.operators import output_drift, readings
from careledger.operators.drift_reports import is_kind
from careledger.operators.economics import roll_up_review_sums, aggregate_review_sums
from careledger.operators.gate import Gate, offending_requests, with_fail_rate
from careledger.operators.outcomes import filter_claim_rows, with_precomputed_outcomes
from careledger.operators.requests import assemble_inputs, parse_payload_fields
from careledger.plans.baselines import Baseline
from careledger.plans.drift import append_readings, take_readings
from careledger.runtime import checkpoint, run_in_parallel
from careledger.sources import files
from careledger.sources.batch_table import BatchTable
from careledger.streaming.lookups import build_key_range_filter, sorted_lookup_table
from careledger.streaming.runner import AVAILABLE_NOW, Schedule

SLOT = timedelta(hours=6)
WINDOW_SLOTS = utc.WEEK // SLOT

_SLOT_KEYS = ["model", "slot"]
_RUN_KEYS = ["model", "tick"]

_SLOT_SUMS = {
    "labels": "predicted_class string, n bigint, checked_rows bigint, "
    "newest struct<ts: timestamp, id: bigint, model_version: string>, batch_id bigint",
    "buckets": "feature string, bucket string, n bigint",
    "offenders": "request_id string",
    "reviews": "claims bigint, costly_total bigint, flagged bigint, caught bigint, "
    "leakage_total decimal(22,2), leakage_caught decimal(22,2), first_date date, last_date date",
}


class _SlotRange(NamedTuple):
    first: int
    last: int

    def overlap(self, metadata: dict) -> bool:
        """Return whether a committed batch's slot range overlaps this range."""
        first, last = metadata["slots"]
        return first <= self.last and self.first <= last


def _tick_timestamp(tick: Column) -> Column:
    return timestamp_micros(tick * utc.to_micros(SLOT))


def _explode_to_ticks(
    aggregates_df: DataFrame, first_tick: Column | None = None
) -> DataFrame:
    """Explode each row into one row per `tick` whose window contains its slot."""
    slot = col("slot")
    start = slot + 1 if first_tick is None else first_tick
    return aggregates_df.withColumn(
        "tick", explode(sequence(start, slot + WINDOW_SLOTS))
    )


def _window_counts(slot_counts_df: DataFrame, *keys: str) -> DataFrame:
    """Return the nonzero sliding-window count `n` for each model, key and tick.

    Each slot emits a positive delta when it enters the window and a negative delta when it leaves. The
    cumulative sum of the deltas gives the count, which stays constant until the next delta.
    """
    slot, n = col("slot"), col("n")
    entry_exit_deltas = explode_rows(
        [{"since": slot + 1, "move": n}, {"since": slot + 1 + WINDOW_SLOTS, "move": -n}]
    )
    deltas_df = slot_counts_df.select("model", *keys, entry_exit_deltas)
    window = Window.partitionBy("model", *keys).orderBy("since")
    intervals_df = deltas_df.withColumns(
        {"n": F.sum("move").over(window), "last": lead("since").over(window) - 1}
    )
    nonempty_df = intervals_df.filter((n > 0) & (col("last") >= col("since")))
    return nonempty_df.select(
        "model", explode(sequence("since", "last")).alias("tick"), *keys, n
    )


def _count_distinct_failed_requests(failed_df: DataFrame) -> DataFrame:
    """Count failed requests per model and tick. A retry counts only in windows that contain no earlier write."""
    previous_slot = lag("slot").over(
        Window.partitionBy("model", "request_id").orderBy("slot")
    )
    first_tick = greatest(col("slot"), previous_slot + WINDOW_SLOTS) + 1
    spans_df = (
        failed_df.distinct()
        .withColumn("first_tick", first_tick)
        .groupBy(*_SLOT_KEYS, "first_tick")
        .count()
    )
    grouped_by_tick = _explode_to_ticks(spans_df, col("first_tick")).groupBy(*_RUN_KEYS)
    return grouped_by_tick.agg(F.sum("count").alias("offending_requests"))


class DriftSchedule:
    """Appends a run to the drift report for each due tick, and another when late data changes its window."""

    def __init__(
        self,
        baseline: Baseline,
        reference_log: DataFrame,
        known: KnownValues,
        output_dir: str,
        threshold: float = DEFAULT_THRESHOLD,
    ) -> None:
        """Derive the reference class distribution for all runs from the baseline's visits in `reference_log`."""
        self._spark = spark = reference_log.sparkSession
        self._baseline = baseline
        self._gate = Gate(known)
        self._threshold = threshold
        self._output_dir = output_dir
        checkpoint_labels = partial(
            checkpoint,
            output_drift.reference_label_counts(reference_log, baseline.inputs),
        )
        profile, self._reference_labels = run_in_parallel(
            spark, baseline.profile, checkpoint_labels
        )
        self._stability = profile.stability
        self._reference_label = profile.label
        self._require_same_baseline()
        self.report = BatchTable(spark, f"{output_dir}/report", "drift_history")
        self._sums = {
            name: BatchTable(
                spark,
                f"{output_dir}/slot_{name}",
                name,
                f"model string, slot bigint, {columns}",
            )
            for name, columns in _SLOT_SUMS.items()
        }

    def _require_same_baseline(self) -> None:
        """Record the baseline on first use and reject changes, since stored aggregates depend on its buckets."""
        path = f"{self._output_dir}/baseline.json"
        config = {"label": self._reference_label, "cuts": self._stability.cuts}
        if not files.exists(self._spark, path):
            files.write_json(self._spark, path, config)
        elif files.read_json(self._spark, path) != config:
            raise ValueError(
                f"{self._output_dir} was started with another baseline; use a new folder for this one"
            )

    def run(self, log: DataFrame, schedule: Schedule = AVAILABLE_NOW) -> DataFrame:
        """Process the prediction log stream and return the report when the query terminates."""
        with sorted_lookup_table(self._baseline.outcomes, "visit_id") as outcomes_df:
            schedule.run(
                log, partial(self._on_batch, outcomes_df), f"{self._output_dir}/_stream"
            )
        return self.report.read()

    def _on_batch(
        self, outcomes_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Process one micro-batch. Appends are idempotent per table, so a retry completes only the missing steps."""
        batch_name = f"batch-{batch_id}"
        log_df = batch_df.withColumn(
            "slot", floor(unix_seconds("ts") / SLOT.total_seconds())
        )
        slots = _SlotRange(*log_df.agg(F.min("slot"), F.max("slot")).first())
        if slots.first is None or self.report.has_batch(batch_name):
            return
        self._add_sums(log_df, outcomes_df, slots, batch_id)
        runs_df = checkpoint(self._due_runs(slots, batch_id))
        run_columns = {
            "run_id": concat_ws("-", lit("tick"), "tick", lit(batch_name)),
            "window_start": _tick_timestamp(col("tick") - WINDOW_SLOTS),
            "window_end": _tick_timestamp(col("tick")),
        }
        # Safe to broadcast: there are four runs per model per day, regardless of log volume.
        metrics_df = (
            self._measure(runs_df)
            .join(broadcast(runs_df), _RUN_KEYS)
            .withColumns(run_columns)
        )
        append_readings(self.report, metrics_df, batch_name, self._reference_label)

    def _add_sums(
        self,
        log_df: DataFrame,
        outcomes_df: DataFrame,
        slots: _SlotRange,
        batch_id: int,
    ) -> None:
        fields_df = checkpoint(
            parse_payload_fields(log_df, [*_SLOT_KEYS, "request_id"])
        )
        claims_df = filter_claim_rows(log_df)
        labeled_df = with_precomputed_outcomes(
            claims_df, outcomes_df.filter(build_key_range_filter(claims_df, "visit_id"))
        )
        sums = {
            "labels": log_df.groupBy(*_SLOT_KEYS, "predicted_class").agg(
                count("*").alias("n"),
                count("request_payload").alias("checked_rows"),
                F.max(struct("ts", "id", "model_version")).alias("newest"),
                lit(batch_id).alias("batch_id"),
            ),
            "buckets": self._stability.bucket_counts(
                assemble_inputs(fields_df), _SLOT_KEYS
            ),
            "offenders": offending_requests(self._gate.check_fields(fields_df), "slot"),
            "reviews": aggregate_review_sums(labeled_df, _SLOT_KEYS, self._threshold),
        }
        append_tasks = [
            partial(
                self._sums[name].append, sums[name], f"batch-{batch_id}", slots=slots
            )
            for name in sums
        ]
        run_in_parallel(self._spark, *append_tasks)

    def _stored_sums(self, name: str, slots: _SlotRange) -> DataFrame:
        """Read the aggregates for a slot range, pruning non-overlapping batches before file listing."""
        table = self._sums[name]
        return table.read(table.parts(slots.overlap)).filter(
            col("slot").between(*slots)
        )

    def _due_runs(self, slots: _SlotRange, batch_id: int) -> DataFrame:
        """Return runs for newly due ticks and for earlier ticks whose windows this batch changed."""
        prior_ranges = (
            commit["slots"]
            for commit in self._sums["labels"].commits()
            if commit["batch"] != f"batch-{batch_id}"
        )
        prior_max_tick = max(
            (last + 1 for _, last in prior_ranges), default=slots.first
        )
        max_tick = max(prior_max_tick, slots.last + 1)
        is_current_batch = col("batch_id") == batch_id
        affected_slots = _SlotRange(
            min(slots.first, prior_max_tick) - WINDOW_SLOTS, slots.last + WINDOW_SLOTS
        )
        labels_df = self._stored_sums("labels", affected_slots)
        return (
            _explode_to_ticks(labels_df)
            .filter(col("tick") <= lit(max_tick))
            .groupBy(*_RUN_KEYS)
            .agg(
                F.sum("n").alias("window_n"),
                F.sum("checked_rows").alias("checked_rows"),
                F.max("newest")["model_version"].alias("model_version"),
                bool_or(is_current_batch).alias("changed"),
            )
            .filter(col("changed") | (col("tick") > lit(prior_max_tick)))
        )

    def _measure(self, runs_df: DataFrame) -> DataFrame:
        first_tick, last_tick = runs_df.agg(F.min("tick"), F.max("tick")).first()
        sums = {
            name: self._stored_sums(
                name, _SlotRange(first_tick - WINDOW_SLOTS, last_tick - 1)
            )
            for name in self._sums
        }
        run_keys_df = runs_df.select(*_RUN_KEYS)

        def filter_due_runs(per_tick_df: DataFrame) -> DataFrame:
            return per_tick_df.join(broadcast(run_keys_df), _RUN_KEYS, "left_semi")

        def compute_feature_drift() -> DataFrame:
            counts_df = filter_due_runs(
                _window_counts(sums["buckets"], "feature", "bucket")
            )
            return readings.stability_readings(
                self._stability.psi(counts_df, run_keys_df), _RUN_KEYS
            )

        def compute_prediction_drift() -> DataFrame:
            counts_df = filter_due_runs(
                _window_counts(sums["labels"], "predicted_class")
            )
            return readings.mix_readings(
                output_drift.compare_class_mix(
                    counts_df, self._reference_labels, _RUN_KEYS
                ),
                _RUN_KEYS,
            )

        def compute_fail_rate() -> DataFrame:
            checked_df = runs_df.filter(col("checked_rows") > 0).select(
                *_RUN_KEYS, "checked_rows"
            )
            counts_df = checked_df.join(
                _count_distinct_failed_requests(sums["offenders"]), _RUN_KEYS, "left"
            ).fillna(0)
            return readings.gate_readings(with_fail_rate(counts_df), _RUN_KEYS)

        def compute_performance() -> DataFrame:
            reviews_df = roll_up_review_sums(
                filter_due_runs(_explode_to_ticks(sums["reviews"])), _RUN_KEYS
            )
            return readings.performance_readings(
                output_drift.compare_to_benchmark(reviews_df, _RUN_KEYS), _RUN_KEYS
            )

        return take_readings(
            self._spark,
            compute_feature_drift,
            compute_prediction_drift,
            compute_fail_rate,
            compute_performance,
        )


def latest_runs(report_df: DataFrame) -> DataFrame:
    """Return summary metrics from the latest run for each model and tick."""

    def max_metric_value(kind: str) -> Column:
        return F.max(when(is_kind(kind), col("metric_value")))

    summary_metrics = {
        "window_n": F.max("window_n"),
        "max_feature_psi": max_metric_value("feature_psi"),
        "drifted_features": count_if(is_kind("feature_psi") & col("alert")),
        "prediction_psi": max_metric_value("prediction_psi"),
        "gate_fail_rate": max_metric_value("gate_fail_rate"),
        "recall_rate": max_metric_value("perf_recall_costly"),
        "run_status": readings.run_status(),
    }
    return (
        report_df.groupBy("model", col("window_end").alias("tick_ts"), "run_id")
        .agg(
            F.max("id").alias("last_id"),
            *[expr.alias(name) for name, expr in summary_metrics.items()],
        )
        .groupBy("model", "tick_ts")
        .agg(*[max_by(name, "last_id").alias(name) for name in summary_metrics])
    )
