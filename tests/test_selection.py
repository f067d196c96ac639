"""Tests for evaluating candidate models on every split."""

from __future__ import annotations

from dataclasses import replace

import pytest

from careledger.domain import CLAIM_OUTCOME
from careledger.models import selection
from careledger.models.classifier import Classifier
from careledger.models.encoding import Encoding, fit_encoding
from careledger.models.learners import EncodedTrainingSet
from careledger.models.scorers import AdditiveScore
from careledger.operators.splits import SplitFrame
from tests.comparing import assert_same_table

SPEC = replace(CLAIM_OUTCOME, numeric=("billed_amount",), categorical=("ward",))


@pytest.fixture
def data(spark):
    """Build a year of data with ten visits per month, four of which have an invalid or null label."""
    visits_df = spark.range(120, numPartitions=2).selectExpr(
        "id as visit_id",
        "add_months('2024-01-01', int(id div 10)) as visit_date",
        "id * 7919 % 40000 as billed_amount",
        "string(id % 2) as ward",
        f"array('Paid', 'Pending', 'Rejected', 'Lost', null)[int(id % 5)] as {SPEC.label}",
    )
    return SplitFrame.of(visits_df)


def test_training_rows_are_scored_without_reencoding(data, monkeypatch):
    train_df = data.part("train")
    encoded_counts = []
    original_input_table = Encoding.input_table
    training_set = EncodedTrainingSet.of(train_df, SPEC, fit_encoding(train_df, SPEC))
    scores = [
        AdditiveScore(0.5 - abs(slope), [slope], [[slope, 0.0, 0.0, 0.0]])
        for slope in (-1.0, 0.0, 1.0)
    ]
    classifiers = {"logreg": Classifier(SPEC, training_set.encoding, "logreg", scores)}
    rule = selection.simple_rule(SPEC)
    expected = selection._evaluate_classifiers(
        data.rows, training_set.encoding, classifiers, simple_rule=rule
    ).toArrow()

    def spy_input_table(encoding, df, *args):
        encoded_counts.append(df.count())
        return original_input_table(encoding, df, *args)

    monkeypatch.setattr(Encoding, "input_table", spy_input_table)
    assert_same_table(
        selection._evaluate_candidates(data, training_set, classifiers), expected
    )
    assert encoded_counts == [120 - sum(training_set.class_sizes.values())] == [66]
