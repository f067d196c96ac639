"""Tests that models trained together fit their shared encoding only once."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from careledger.queries import modelling, workspace
from tests.rows import claim, patient, records, visit


@pytest.fixture
def untrained_dir(spark, tmp_path, monkeypatch):
    for name, df in records(spark, [patient(1)], [visit(1, 1)], [claim(1)]).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(workspace.Workspace, "data", Mock())
    return str(tmp_path)


def assert_shared_encoding(module, train_models, monkeypatch):
    mock_fit_encoding = Mock()
    mock_training_set = Mock(side_effect=InterruptedError)
    monkeypatch.setattr(module, "fit_encoding", mock_fit_encoding)
    monkeypatch.setattr("careledger.plans.training.training_set", mock_training_set)
    with pytest.raises(InterruptedError):
        train_models()
    assert mock_fit_encoding.call_count == 1
    assert [call.args[2] for call in mock_training_set.call_args_list] == [
        mock_fit_encoding.return_value
    ] * 2


def test_saved_models_share_one_encoding(spark, untrained_dir, monkeypatch):
    assert_shared_encoding(
        workspace, workspace.Workspace(spark, untrained_dir).all_saved, monkeypatch
    )


def test_parity_check_models_share_one_encoding(spark, untrained_dir, monkeypatch):
    assert_shared_encoding(
        modelling,
        lambda: modelling.train_serve_parity(spark, untrained_dir),
        monkeypatch,
    )
