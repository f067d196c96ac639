"""Streaming jobs must produce the same tables regardless of arrival order, restarts and failures."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    pmod,
    struct,
    xxhash64,
)

from careledger.functions import utc
from careledger.operators.log_windows import LAST_WEEK
from careledger.plans.baselines import Baseline
from careledger.plans.governance import apply_log_retention
from careledger.queries import streams
from careledger.queries.inputs import read_log
from careledger.sources import files
from careledger.sources.batch_table import BatchTable
from careledger.sources.tables import (
    read_known_values,
    read_records,
    read_table,
    write_table,
)
from careledger.streaming import log_monitors
from careledger.streaming.drift_schedule import DriftSchedule, latest_runs
from careledger.streaming.lookups import (
    MAX_RANGES,
    build_key_range_filter,
    sorted_lookup_table,
)
from careledger.streaming.patient_history import track_patient_history
from careledger.streaming.runner import Schedule, read_file_stream
from careledger.streaming.sinks import MergeOnReadTable, latest_by
from tests.comparing import assert_same_table, run_reference_query
from tests.rows import NOON, make_log_row, table

NO_DELAY_SCHEDULE = Schedule(pause_seconds=0)


@pytest.fixture
def rough_ride(spark, data_dir, tmp_path, monkeypatch):
    """Run a job on half of a table, then restart it with the rest as late data and inject one post-write failure."""
    original_append = BatchTable.append
    pending_failures = [OSError("the connection was lost after the write")]

    def append_then_fail(self, rows, batch, **options):
        appended = original_append(self, rows, batch, **options)
        if batch == "batch-1" and pending_failures:
            raise pending_failures.pop()
        return appended

    monkeypatch.setattr(BatchTable, "append", append_then_fail)

    def run_job(job, table_name="prediction_log"):
        df = read_table(spark, data_dir, table_name)
        source_dir = f"{tmp_path}/source"
        for half in (0, 1):
            df.where(pmod(df.columns[0], lit(2)) == half).write.mode("append").parquet(
                source_dir
            )
            result = job(
                read_file_stream(spark, source_dir, table_name),
                schedule=NO_DELAY_SCHEDULE,
            )
        assert not pending_failures
        return result

    return run_job


def test_hourly_counts(rough_ride, data_dir, tmp_path):
    counts = rough_ride(
        partial(log_monitors.count_hourly_predictions, output_dir=str(tmp_path))
    )
    assert_same_table(
        counts, run_reference_query(data_dir, "stream_hourly_predictions")
    )


def test_hourly_fail_rates(spark, rough_ride, data_dir, tmp_path):
    job = partial(
        log_monitors.watch_fail_rate,
        known=read_known_values(spark, data_dir),
        output_dir=str(tmp_path),
    )
    assert_same_table(
        rough_ride(job), run_reference_query(data_dir, "stream_gate_fail_rate")
    )


def test_hourly_latency_p95_is_within_rank_error_bound(rough_ride, data_dir, tmp_path):
    hourly_stats = (
        rough_ride(partial(log_monitors.watch_latency, output_dir=str(tmp_path)))
        .toArrow()
        .to_pandas()
    )
    log = pq.read_table(f"{data_dir}/prediction_log.parquet").to_pandas()
    latencies_by_hour = dict(list(log.groupby(log.ts.dt.floor("h")).latency_ms))
    assert len(hourly_stats) == len(latencies_by_hour)
    for row in hourly_stats.itertuples():
        latencies = latencies_by_hour[row.hour_start]
        assert (row.requests, row.max_ms, row.alarm) == (
            len(latencies),
            latencies.max(),
            row.p95_ms > 60,
        )
        assert (latencies <= row.p95_ms).mean() >= 0.94 and (
            latencies < row.p95_ms
        ).mean() <= 0.96


def test_deduplicated_requests_are_preserved_by_compaction(
    spark, rough_ride, data_dir, tmp_path, monkeypatch
):
    compacting_table = replace(log_monitors.DISTINCT_REQUESTS, fan_in=2)
    monkeypatch.setattr(log_monitors, "DISTINCT_REQUESTS", compacting_table)
    deduplicated = rough_ride(
        partial(log_monitors.drop_retried_writes, output_dir=str(tmp_path))
    )
    expected = run_reference_query(data_dir, "stream_log_dedup")
    assert_same_table(deduplicated.select(*expected.column_names), expected)
    assert (
        compacting_table.stored(spark, str(tmp_path)).read().count()
        == expected.num_rows
    )


def test_late_visits_correct_patient_history(spark, rough_ride, data_dir, tmp_path):
    patients, _, billing = read_records(spark, data_dir)
    job = partial(
        track_patient_history,
        patients=patients,
        billing=billing,
        output_dir=str(tmp_path),
    )
    assert_same_table(
        rough_ride(job, "visits"),
        run_reference_query(data_dir, "stream_patient_history"),
    )


def test_late_rows_append_corrected_drift_runs(spark, rough_ride, data_dir, tmp_path):
    log = read_log(spark, data_dir)
    known_values = read_known_values(spark, data_dir)
    earlier_log = log.where(LAST_WEEK.locate(log)[1])
    baseline = Baseline.of(read_records(spark, data_dir))
    report = rough_ride(
        DriftSchedule(baseline, earlier_log, known_values, str(tmp_path)).run
    )
    assert_same_table(
        latest_runs(report), run_reference_query(data_dir, "scheduled_drift_runs")
    )
    metric_key_count = count_distinct(
        struct("run_id", "model", "metric_kind", "feature")
    )
    counts = report.agg(
        count("*"),
        metric_key_count,
        *map(count_distinct, ("id", "run_id", "window_end")),
    )
    num_rows, num_metric_keys, num_ids, num_runs, num_windows = counts.first()
    assert (
        num_rows == num_metric_keys == num_ids
        and num_windows < num_runs <= 2 * num_windows
    )

    assert (
        DriftSchedule(baseline, earlier_log, known_values, str(tmp_path))
        .report.read()
        .count()
        == num_rows
    )
    with pytest.raises(ValueError, match="another baseline"):
        DriftSchedule(
            replace(baseline, inputs=baseline.inputs.where("age > 50")),
            earlier_log,
            known_values,
            str(tmp_path),
        )


@pytest.fixture
def log(spark, tmp_path):
    """Return a prediction log BatchTable containing two rows."""
    log_table = BatchTable(spark, f"{tmp_path}/log", "prediction_log")
    log_table.append(
        table(spark, "prediction_log", [make_log_row(1), make_log_row(2)]),
        "first",
        split_by=col("model"),
    )
    return log_table


@pytest.fixture
def counted(spark, tmp_path):
    """Return a function that starts or resumes a monitor on the log table and returns its cumulative row count."""

    def count_predictions():
        stream = read_file_stream(
            spark, f"{tmp_path}/log", "prediction_log", output_dir=f"{tmp_path}/live"
        )
        return (
            log_monitors.count_hourly_predictions(stream, f"{tmp_path}/live")
            .agg(F.sum("predictions"))
            .first()[0]
        )

    return count_predictions


def test_monitor_counts_appended_rows_without_recounting_rewritten_rows(
    spark, log, counted
):
    assert counted() == 2
    log.rewrite(log.parts(), log.read())
    log.append(table(spark, "prediction_log", [make_log_row(3)]), "second")
    assert counted() == 3


@pytest.mark.parametrize(
    ("failing_step", "rows_meanwhile"), [("write_json", 2), ("move", 3)]
)
def test_append_retried_after_interrupted_commit_is_counted_once(
    spark, log, counted, tmp_path, monkeypatch, failing_step, rows_meanwhile
):
    second_batch = table(spark, "prediction_log", [make_log_row(3)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, failing_step, lambda *_: 1 / 0)
        log.append(second_batch, "second")
    assert (log.read().count(), counted()) == (rows_meanwhile, 2)
    BatchTable(spark, f"{tmp_path}/log", "prediction_log").append(
        second_batch, "second"
    )
    assert log.read().count() == counted() == 3


@pytest.mark.parametrize(
    "same_run",
    [True, False],
    ids=["expired parts deleted", "expired parts only retired"],
)
def test_new_monitor_counts_only_retained_rows(spark, tmp_path, counted, same_run):
    cutoff = NOON.replace(year=NOON.year - 2)
    rows = [
        make_log_row(1),
        make_log_row(2, ts=cutoff),
        make_log_row(3, ts=cutoff),
        make_log_row(4, ts=cutoff - utc.DAY),
    ]
    writer, later_writer = (
        BatchTable(spark, f"{tmp_path}/log", "prediction_log") for _ in range(2)
    )
    writer.append(
        table(spark, "prediction_log", rows), "all", split_by=utc.utc_month("ts")
    )
    apply_log_retention(writer if same_run else later_writer)
    assert counted() == 3


def test_compaction_rewrites_rows_once_per_tier_and_open_reads_few_metadata_files(
    spark, tmp_path, monkeypatch
):
    sink = MergeOnReadTable("numbers", "id bigint", latest_by("id"))
    num_batches = 72
    batch_size = 2000
    batch_table = sink.stored(spark, str(tmp_path))
    bytes_written = {"batch": 0, "rewrite": 0}
    original_move = files.move

    def measure_and_move(session, source, target):
        bytes_written[Path(target).name.partition("-")[0]] += files.size_in_bytes(
            session, source
        )
        original_move(session, source, target)

    monkeypatch.setattr(files, "move", measure_and_move)
    for batch_id in range(num_batches):
        ids = spark.range(
            batch_id * batch_size, (batch_id + 1) * batch_size, numPartitions=1
        ).select(xxhash64("id").alias("id"))
        sink.add(batch_table, ids, batch_id)
    assert bytes_written["rewrite"] < 2 * bytes_written["batch"]
    assert (
        len(batch_table.parts()) == 2
        and len(list(tmp_path.glob("numbers/data/*"))) == 2 + sink.fan_in
    )

    metadata_reads = []
    original_read_json = files.read_json
    monkeypatch.setattr(
        files,
        "read_json",
        lambda session, path: metadata_reads.append(path)
        or original_read_json(session, path),
    )
    assert (
        sink.read(spark, str(tmp_path)).count() == num_batches * batch_size
        and len(metadata_reads) == 7
    )


def test_lookup_pushes_key_range_filter_down_to_scan(spark, capsys):
    with sorted_lookup_table(spark.range(100_000), "id") as lookup:
        matched = lookup.where(
            build_key_range_filter(
                spark.createDataFrame([(5,), (None,), (70_000,)], "id bigint"), "id"
            )
        )
        matched.explain("formatted")
        assert (
            "GreaterThanOrEqual(id,70000)" in capsys.readouterr().out
            and matched.count() == 2
        )
        many_keys = spark.range(0, 100_000, 100_000 // (3 * MAX_RANGES))
        assert many_keys.exceptAll(
            lookup.where(build_key_range_filter(many_keys, "id"))
        ).isEmpty()
        assert lookup.where(build_key_range_filter(spark.range(0), "id")).isEmpty()


def test_multi_file_table_is_replayed_in_place(spark, tmp_path):
    df = table(
        spark,
        "prediction_log",
        [make_log_row(i, latency_ms=float(i)) for i in range(1, 101)],
    )
    write_table(df.repartition(5), str(tmp_path), "prediction_log")
    (row,) = streams.stream_latency_alarm(spark, str(tmp_path)).collect()
    assert row[1:] == (100, 100, 95, True)


def test_draining_job_raises_after_max_attempts(spark, tmp_path):
    table(spark, "prediction_log", [make_log_row(1)]).write.parquet(
        f"{tmp_path}/source"
    )
    attempted_batch_ids = []

    def fail_batch(_batch, batch_id):
        attempted_batch_ids.append(batch_id)
        raise OSError("the sink is down")

    with pytest.raises(StreamingQueryException):
        NO_DELAY_SCHEDULE.run(
            read_file_stream(spark, f"{tmp_path}/source", "prediction_log"),
            fail_batch,
            f"{tmp_path}/state",
        )
    assert attempted_batch_ids == [0] * NO_DELAY_SCHEDULE.attempts
