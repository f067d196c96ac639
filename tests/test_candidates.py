"""Tests for queries that train their own models, run on the small tables with edge-case rows."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest

from careledger.domain import CLAIM_OUTCOME, MODELS
from careledger.operators.metrics import SUMMARY_METRICS
from careledger.queries import modelling
from careledger.runtime import run_in_parallel
from tests.comparing import run_reference_query

QUERIES = {
    "logreg": modelling.claim_logistic_regression,
    "gbm": modelling.claim_boosted_trees,
    "selection": modelling.candidate_selection,
    "parity": modelling.train_serve_parity,
}


@pytest.fixture(scope="module")
def results(spark, data_dir):
    dfs = run_in_parallel(
        spark, *[partial(query, spark, data_dir) for query in QUERIES.values()]
    )
    return {name: df.toArrow().to_pandas() for name, df in zip(QUERIES, dfs)}


@pytest.fixture(scope="module")
def test_visits(data_dir):
    return sorted(
        run_reference_query(data_dir, "_splits")
        .to_pandas()
        .query("split_name == 'test'")
        .visit_id
    )


@pytest.mark.parametrize("name", ["logreg", "gbm"])
def test_candidate_scores_every_test_visit_and_matches_selection_metrics(
    results, test_visits, name
):
    predictions = results[name]
    probabilities = results[name].filter(like="prob_").to_numpy()
    assert sorted(predictions.visit_id) == test_visits
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert predictions.predicted_class.tolist() == [
        CLAIM_OUTCOME.classes[class_index]
        for class_index in probabilities.argmax(axis=1)
    ]

    recalls = (
        (predictions.actual_class == predictions.predicted_class)
        .groupby(predictions.actual_class)
        .mean()
    )
    metrics = results["selection"].set_index(["model", "candidate"]).loc["B", name]
    assert (metrics.balanced_accuracy, metrics.costly_recall) == pytest.approx(
        (recalls.mean(), recalls["Rejected"])
    )


def test_selection_includes_baselines_and_picks_one_candidate_per_model(
    results, data_dir
):
    keys = ["model", "candidate"]
    selection = results["selection"]
    baselines = (
        run_reference_query(data_dir, "baseline_metrics")
        .to_pandas()
        .query("split_name == 'test'")
        .set_index(keys)
    )
    actual = selection.set_index(keys).loc[baselines.index]
    np.testing.assert_allclose(
        actual[list(SUMMARY_METRICS)], baselines[list(SUMMARY_METRICS)]
    )
    assert sorted(selection[selection.is_chosen].model) == list(MODELS)


def test_train_serve_parity_holds_for_band_boundaries_and_edge_case_strings(
    results, test_visits
):
    for _, rows in results["parity"].groupby("model"):
        assert sorted(rows.visit_id) == test_visits
        assert rows.is_match.all() and not rows.inputs_differing.any()
