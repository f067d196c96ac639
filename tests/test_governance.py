from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pandas as pd
import pytest

from careledger.functions import utc
from careledger.operators.serving_reports import with_override_sequence
from careledger.plans.governance import OverrideStore, apply_log_retention
from careledger.queries import serving
from careledger.sources.batch_table import (
    IMMUTABLE_TABLES,
    BatchTable,
    ImmutableTableError,
)
from tests.rows import NOON, make_log_row, make_override, table

CUTOFF = NOON.replace(year=NOON.year - 2)


def make_overrides_df(spark, *rows):
    return table(spark, "prediction_override", rows)


@pytest.fixture
def store(spark, tmp_path):
    override_store = OverrideStore(spark, str(tmp_path))
    override_store.append(make_overrides_df(spark, make_override(2), make_override(1)))
    return override_store


@pytest.fixture
def log(spark, tmp_path):
    timestamps = [
        NOON,
        CUTOFF,
        CUTOFF - timedelta(microseconds=1),
        CUTOFF - timedelta(days=90),
    ]
    log_table = BatchTable(spark, str(tmp_path), "prediction_log")
    log_df = table(
        spark,
        "prediction_log",
        [make_log_row(i, ts=ts) for i, ts in enumerate(timestamps)],
    )
    log_table.append(log_df, "all", split_by=utc.utc_month("ts"))
    return log_table


def test_append_inserts_corrections_and_skips_duplicates(spark, store):
    assert (
        store.append(
            make_overrides_df(
                spark, make_override(1), make_override(2), make_override(2)
            )
        )
        == 0
    )
    assert (
        store.append(
            make_overrides_df(
                spark, make_override(2), make_override(3, ts=NOON - timedelta(days=1))
            )
        )
        == 1
    )
    store.verify()
    sequence = {
        row.id: (row.override_no, row.is_current)
        for row in with_override_sequence(store.table.read()).collect()
    }
    assert sequence == {3: (1, False), 1: (2, False), 2: (3, True)}


@pytest.mark.parametrize(
    ("row", "error"),
    [
        (make_override(4, actor=None), ValueError),
        (make_override(4, model="C"), ValueError),
        (make_override(3, reason="another row with the same id"), ValueError),
        (make_override(1, reason="edited"), ImmutableTableError),
    ],
)
def test_append_rejects_entire_batch_on_invalid_override(spark, store, row, error):
    with pytest.raises(error):
        store.append(make_overrides_df(spark, make_override(3), row))
    assert store.table.read().count() == 2


def test_override_store_rejects_deletes_and_detects_missing_files(spark, store):
    with pytest.raises(ImmutableTableError):
        store.table.rewrite(store.table.parts(), make_overrides_df(spark))
    Path(
        store.table.read()
        .select("_metadata.file_path")
        .first()[0]
        .removeprefix("file:")
    ).unlink()
    with pytest.raises(ImmutableTableError):
        store.verify()


def test_retention_keeps_rows_at_cutoff_and_skips_unexpired_partitions(log, tmp_path):
    latest_part = log.parts()[-1]
    assert apply_log_retention(log) == []
    assert sorted(row.id for row in log.read().collect()) == [0, 1]
    assert latest_part in log.parts()
    assert len(list(tmp_path.rglob("part=*"))) == 2
    commit_count = len(log.commits())
    assert apply_log_retention(log) == [] and len(log.commits()) == commit_count


def test_retention_reports_expired_files_from_previous_run_without_deleting(
    spark, log, tmp_path
):
    expired_dirs = apply_log_retention(
        BatchTable(spark, str(tmp_path), "prediction_log")
    )
    assert len(expired_dirs) == 2 and all(Path(path).is_dir() for path in expired_dirs)
    assert log.read().count() == 2


def test_retention_report_matches_pandas_reference(spark, data_dir):
    log_pdf = pd.read_parquet(f"{data_dir}/prediction_log.parquet")
    retained_ts = log_pdf.ts.where(
        log_pdf.ts >= log_pdf.ts.max() - pd.DateOffset(months=24)
    )
    by_model_month = retained_ts.groupby(
        [log_pdf.model, log_pdf.ts.dt.date.map(lambda day: day.replace(day=1))]
    )
    report = (
        serving.log_retention(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index(["model", "log_month"])
        .sort_index()
    )
    assert report.rows_before.to_dict() == by_model_month.size().to_dict()
    assert report.rows_kept.to_dict() == by_model_month.count().to_dict()
    assert (
        report.oldest_kept_ts.dropna().to_dict()
        == by_model_month.min().dropna().to_dict()
    )
    assert report.rows_deleted.sum() == retained_ts.isna().sum() > 0


@pytest.mark.parametrize("name", IMMUTABLE_TABLES)
def test_retention_rejects_immutable_tables(spark, tmp_path, name):
    with pytest.raises(ImmutableTableError):
        apply_log_retention(BatchTable(spark, str(tmp_path), name))
