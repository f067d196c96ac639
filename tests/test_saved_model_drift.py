"""Tests for the inputs passed to the saved-model drift monitor."""

from __future__ import annotations

from datetime import timedelta
from unittest.mock import Mock

from careledger.queries import monitoring
from careledger.queries.inputs import read_log
from tests.rows import NOON, claim, write_data_dir, make_log_row, patient, visit


def test_only_last_weeks_visits_are_joined_to_outcomes(spark, tmp_path, monkeypatch):
    log_rows = [
        make_log_row(1, visit_id=1, ts=NOON - timedelta(days=30)),
        make_log_row(2, visit_id=2),
    ]
    visits = list(map(visit, range(4)))
    claims = list(map(claim, range(4)))
    data_dir = write_data_dir(
        tmp_path,
        patients=[patient(1)],
        visits=visits,
        billing=claims,
        prediction_log=log_rows,
    )
    workspace = Mock(
        **{"rescore_log.return_value.log.read.return_value": read_log(spark, data_dir)}
    )
    monkeypatch.setattr(monitoring, "Workspace", lambda *_: workspace)
    monkeypatch.setattr(
        monitoring, "monitor_saved_models", lambda window, outcomes, *_: outcomes
    )
    assert [
        row.visit_id for row in monitoring.saved_model_drift(spark, data_dir).collect()
    ] == [2]
