"""Tests for the baseline stored with each model version."""

from __future__ import annotations

from unittest.mock import Mock

from careledger.domain import CLAIM_OUTCOME
from careledger.operators.outcomes import OUTCOME_COLUMNS, get_window_outcomes
from careledger.operators.spine import build_spine
from careledger.operators.splits import SplitFrame
from careledger.plans import baselines, serving_config
from tests.comparing import with_row_counter
from tests.rows import claim, make_log_row, patient, records, table, visit


def test_class_distribution_and_benchmark_share_one_scoring_pass(
    spark, tmp_path, monkeypatch
):
    outcomes_df, rows_read = with_row_counter(
        spark.range(10).selectExpr(
            "'B' as model",
            "date_add(date'2024-01-01', int(id)) as visit_date",
            "if(id < 4, 'Rejected', 'Paid') as actual_class",
            "if(id % 2 = 0, 'Rejected', 'Paid') as predicted_class",
            "id / 10 as p_costly",
            "cast(100 as decimal(12,2)) as leakage_amount",
        )
    )
    monkeypatch.setattr(baselines, "InputProfile", Mock())
    saved_model = Mock(
        folder=str(tmp_path), classifier=Mock(outcomes=lambda test_df: outcomes_df)
    )
    baselines.VersionBaseline.record(saved_model, Mock(rows=outcomes_df), 0.1)
    baseline = baselines.VersionBaseline.of(spark, saved_model)
    assert baseline.predicted == {"Paid": 5, "Pending": 0, "Rejected": 5}
    assert (baseline.benchmark.recall, rows_read.value) == (0.75, 10)


def test_threshold_and_baseline_share_one_input_scan(spark, monkeypatch):
    constant_exprs = [
        f"1 as {name}"
        for name in ("leakage_amount", CLAIM_OUTCOME.label, *CLAIM_OUTCOME.inputs)
    ]
    monthly_df = spark.range(12).selectExpr(
        "id as visit_id",
        "add_months('2024-01-01', int(id)) as visit_date",
        *constant_exprs,
    )
    df, rows_read = with_row_counter(monthly_df)
    split_frame = SplitFrame.of(df)
    test_row_counts = []
    monkeypatch.setattr(
        serving_config,
        "derive_threshold_pct",
        lambda _, eval_frame: eval_frame.part("val").count(),
    )
    monkeypatch.setattr(
        baselines.VersionBaseline,
        "record",
        lambda *args: test_row_counts.append(args[1].part("test").count()),
    )
    rows_read_before = rows_read.value
    assert (
        serving_config.prepare_for_serving(
            Mock(**{"classifier.spec": CLAIM_OUTCOME}), split_frame
        )
        == 0.01
    )
    assert (test_row_counts, rows_read.value - rows_read_before) == ([2], 12)


def test_window_outcomes_include_only_visits_in_window(spark):
    source_tables = records(
        spark,
        [patient(1)],
        list(map(visit, range(6))),
        list(map(claim, (0, 1, 2, 2, 3))),
    )
    log_df = table(
        spark,
        "prediction_log",
        [
            make_log_row(i, visit_id=visit_id)
            for i, visit_id in enumerate((1, 1, 2, 5, 99, None))
        ],
    )
    expected = (
        build_spine(*source_tables)
        .filter("visit_id in (1, 2)")
        .select(*OUTCOME_COLUMNS)
        .collect()
    )
    assert len(expected) == 3 and sorted(
        get_window_outcomes(log_df, source_tables).collect()
    ) == sorted(expected)
