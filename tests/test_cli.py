from __future__ import annotations

import pytest

from careledger.cli import main
from careledger.sources.tables import read_table
from careledger.streaming.log_monitors import HOURLY_FAIL_RATES
from tests.comparing import assert_same_table, run_reference_query


def run(command):
    return main(command.split())


def test_list_shows_description_for_every_query(capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        "department_scorecard" in descriptions and "None" not in descriptions.values()
    )


def test_unknown_window_is_a_usage_error():
    with pytest.raises(SystemExit):
        run("drift --data x --output y --window last-year")


def test_sql_command_can_query_tables_and_reports(spark, data_dir, tmp_path):
    statement = "SELECT sum(visits), (SELECT count(*) FROM visits JOIN patients USING (patient_id) "
    statement += "JOIN billing USING (visit_id)) FROM department_scorecard"
    assert (
        main(
            [
                "sql",
                "--data",
                data_dir,
                "--statement",
                statement,
                "--save",
                f"{tmp_path}/answer",
            ]
        )
        == 0
    )
    report_count, source_count = spark.read.parquet(f"{tmp_path}/answer").first()
    assert report_count == source_count > 0


def test_stream_gate_matches_reference_with_rocksdb_state_store(
    spark, data_dir, tmp_path
):
    read_table(spark, data_dir, "prediction_log").write.parquet(f"{tmp_path}/in")
    assert (
        run(
            f"stream-gate --data {data_dir} --source {tmp_path}/in --output {tmp_path}/live"
        )
        == 0
    )
    assert "RocksDB" in next(tmp_path.glob("live/*/_stream/offsets/0")).read_text()
    fail_rates_df = HOURLY_FAIL_RATES.read(spark, f"{tmp_path}/live")
    assert_same_table(
        fail_rates_df, run_reference_query(data_dir, "stream_gate_fail_rate")
    )
