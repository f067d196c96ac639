"""Model lifecycle tests, from training to replacement, using the supplied tables and held-out visits."""

from __future__ import annotations

import json
import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import numpy as np
import pytest

from careledger.catalogue import LeakageError
from careledger.domain import CLAIM_OUTCOME, MODELS
from careledger.models import trials
from careledger.models.store import ModelStore
from careledger.plans import serving_config
from careledger.plans.scoring import (
    LogDetail,
    ScoringStore,
    predict_requests,
    score_requests,
)
from careledger.plans.training import train_and_save
from careledger.queries import modelling, monitoring, serving, streams
from careledger.queries.inputs import read_spine
from careledger.queries.workspace import Workspace
from careledger.runtime import run_in_parallel
from careledger.streaming.runner import read_file_stream
from careledger.streaming.scoring import score_request_stream
from tests.comparing import run_reference_query
from tests.rows import NOON, make_request_body, collect_as_dict, make_request, table

BILLED_INPUTS = ["billed_amount", "log_billed_amount", "billed_band"]


def to_pandas(df, *index):
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(list(index)).sort_index() if index else pdf


@pytest.fixture(scope="module", autouse=True)
def predictions(spark, training_dir):
    trainers = (modelling.train_visit_risk_model, modelling.train_claim_outcome_model)
    results = run_in_parallel(
        spark, *[partial(trainer, spark, training_dir) for trainer in trainers]
    )
    return {key: to_pandas(df, "visit_id") for key, df in zip(MODELS, results)}


@pytest.fixture(scope="module", autouse=True)
def ablation(request, spark, training_dir):
    """Start the ablation early if its test is selected, since its hundreds of small jobs leave most cores idle."""
    is_selected = any("ablation" in item.name for item in request.session.items)
    with ThreadPoolExecutor(max_workers=1) as pool:
        yield (
            pool.submit(modelling.leakage_ablation, spark, training_dir)
            if is_selected
            else None
        )


@pytest.fixture(scope="module")
def workspace(spark, training_dir):
    return Workspace(spark, training_dir)


@pytest.fixture
def store(spark, workspace, tmp_path):
    """Return a copy of the published model store that a test can safely modify."""
    workspace.deployment()
    return ModelStore(
        spark,
        str(
            shutil.copytree(
                workspace.store.root.removeprefix("file:"), tmp_path / "models"
            )
        ),
    )


@pytest.mark.parametrize("key", MODELS)
def test_trained_models_meet_auc_and_calibration_targets_on_test_split(
    predictions, workspace, key
):
    test_pdf, spec = predictions[key], MODELS[key]
    assert 0.43 <= test_pdf.groupby("actual_class").is_correct.mean().mean() <= 0.65
    is_costly = test_pdf.actual_class == spec.costly
    ranks = test_pdf[f"prob_{spec.costly.lower()}"].rank()
    assert (ranks[is_costly].mean() - (is_costly.sum() + 1) / 2) / (
        ~is_costly
    ).sum() >= 0.64
    np.testing.assert_allclose(test_pdf.filter(like="prob_").sum(axis=1), 1)
    for name in spec.classes:
        assert test_pdf[f"prob_{name.lower()}"].mean() == pytest.approx(
            (test_pdf.actual_class == name).mean(), abs=0.08
        )
    manifest = workspace.store.latest(key).manifest
    assert manifest["splits"]["test"]["rows"] == len(test_pdf)
    chosen_metrics = manifest["candidate_metrics"][test_pdf.chosen_estimator.iloc[0]]
    assert chosen_metrics["test"]["accuracy"] == pytest.approx(
        test_pdf.is_correct.mean()
    )


def test_boosted_trees_capture_rejection_peak_in_mid_sized_claims(
    spark, training_dir, workspace
):
    scored_df = modelling.claim_boosted_trees(spark, training_dir).join(
        workspace.data.part("test"), "visit_id"
    )
    test_pdf = to_pandas(
        scored_df.select(
            "billed_band", "prob_rejected", "actual_class", "predicted_class"
        )
    )
    assert test_pdf.groupby("billed_band").prob_rejected.mean().idxmax() == "15k-30k"
    assert (
        0.43
        <= (test_pdf.actual_class == test_pdf.predicted_class)
        .groupby(test_pdf.actual_class)
        .mean()
        .mean()
        <= 0.65
    )


def test_model_summary_matches_training_metrics(spark, training_dir, workspace):
    for row in modelling.saved_model_summary(spark, training_dir).collect():
        metrics = workspace.store.latest(row.model).manifest["candidate_metrics"]
        chosen = metrics[row.chosen_estimator]
        assert (row.train_accuracy, row.val_accuracy) == (
            chosen["train"]["accuracy"],
            chosen["val"]["accuracy"],
        )
        assert (
            row.balanced_accuracy == pytest.approx(chosen["test"]["balanced_accuracy"])
            and row.beats_majority
        )
        assert (
            row.simple_rule_costly_recall
            == metrics["simple_rule"]["test"]["costly_recall"]
        )


def test_training_rejects_feature_with_target_leakage(workspace, store):
    with pytest.raises(LeakageError):
        train_and_save(
            workspace.data, replace(CLAIM_OUTCOME, numeric=("leakage_amount",)), store
        )


def test_evaluation_and_serving_config_select_same_profitable_threshold(
    spark, training_dir, predictions
):
    sweep = to_pandas(
        modelling.model_evaluation_run(spark, training_dir),
        "split_name",
        "threshold_pct",
    )
    best_threshold_pct = sweep.loc["val"].net_recovered[::-1].idxmax()
    assert sweep[sweep.is_chosen].index.tolist() == [
        ("test", best_threshold_pct),
        ("val", best_threshold_pct),
    ]
    assert sweep.net_recovered["test", best_threshold_pct] > 0
    assert sweep.flagged["test"].tolist() == [
        (predictions["B"].prob_rejected >= t / 100).sum() for t in range(2, 41)
    ]
    config_df = serving.serving_config_publish(spark, training_dir)
    assert collect_as_dict(config_df, "threshold_source", "operating_threshold") == {
        None: None,
        "rederived": best_threshold_pct / 100,
    }


def test_unreadable_validation_data_falls_back_to_default_threshold(
    spark, store, tmp_path
):
    serving_config.publish_serving_config(
        store, lambda: read_spine(spark, f"{tmp_path}/nowhere"), {}
    )
    assert (
        store.deployment().threshold,
        store.config()["models"]["B"]["threshold_source"],
    ) == (0.19, "fallback")


def test_calibration_brings_probabilities_closer_to_observed_frequencies(
    spark, training_dir
):
    bins = to_pandas(modelling.calibration_before_after(spark, training_dir))
    errors = (
        (bins.mean_predicted - bins.observed_freq)
        .abs()
        .groupby([bins.stage, bins.model])
        .mean()
    )
    assert (errors["calibrated"] < errors["uncalibrated"] / 2).all()


def test_parity_check_passes_for_same_model_and_raises_on_mismatch(workspace):
    test_df = workspace.data.part("test")
    for model in workspace.models():
        assert (
            trials.require_parity(
                trials.compare_serving_parity(model, model, test_df)
            ).count()
            == test_df.count()
        )
    with pytest.raises(trials.ParityError):
        trials.require_parity(
            trials.compare_serving_parity(model, replace(model, sigmoids=None), test_df)
        )


def test_explanations_identify_most_predictive_features(
    spark, training_dir, predictions
):
    importance = to_pandas(
        modelling.permutation_importance(spark, training_dir), "model", "feature"
    ).importance_mean
    assert "visit_type" in importance["A"].nlargest(3)
    assert importance["B"].idxmax() in BILLED_INPUTS

    shap_values = to_pandas(
        modelling.shapley_attributions(spark, training_dir), "visit_id", "feature"
    )
    assert len(shap_values) == len(predictions["B"]) * len(CLAIM_OUTCOME.inputs)
    assert (
        shap_values.attribution.abs().groupby("feature").mean().idxmax()
        in BILLED_INPUTS
    )
    by_visit = shap_values.groupby("visit_id")
    reconstructed_scores = by_visit.attribution.sum() + by_visit.base_value.first()
    np.testing.assert_allclose(
        reconstructed_scores, by_visit.model_score.first(), atol=1e-9
    )

    examples = to_pandas(
        modelling.example_claim_explanations(spark, training_dir),
        "visit_id",
        "input_rank",
    )
    assert examples.case_name.value_counts().tolist() == [8, 8, 8]
    for visit_id, top_features in examples.groupby("visit_id"):
        np.testing.assert_allclose(
            top_features.attribution.abs(),
            shap_values.attribution[visit_id].abs().nlargest(8),
        )


def test_what_if_shifts_features_and_preserves_original_score(
    spark, training_dir, predictions
):
    shifted = to_pandas(modelling.what_if_case_mix(spark, training_dir), "visit_id")
    visits = (
        run_reference_query(training_dir, "visit_billing_spine")
        .to_pandas()
        .set_index("visit_id")
        .loc[shifted.index]
    )
    assert shifted.p_before.equals(predictions["B"].prob_rejected)
    assert (shifted.shifted_age == np.minimum(visits.age + 12, 120)).all()
    expected_billed = [
        (amount * Decimal("1.6")).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in visits.billed_amount
    ]
    assert shifted.shifted_billed.tolist() == expected_billed
    top_provider = visits.insurance_provider.mode()[0]
    assert (
        shifted.shifted_department[visits.department != "ER"] == "ER"
    ).mean() == pytest.approx(0.45, abs=0.04)
    is_reassigned = (
        shifted.shifted_provider[visits.insurance_provider != top_provider]
        == top_provider
    )
    assert is_reassigned.mean() == pytest.approx(0.55, abs=0.04)


def test_shadow_model_flags_same_number_of_requests_as_incumbent(spark, training_dir):
    shadow = to_pandas(modelling.shadow_comparison(spark, training_dir))
    flags = shadow.sort_values(
        ["candidate_p", "id"], ascending=[False, True]
    ).candidate_flagged
    assert flags.tolist() == sorted(shadow.incumbent_flagged, reverse=True)
    assert shadow.candidate_p.between(0, 1).all() and shadow.actual_class.isna().any()


def test_streaming_scoring_matches_batch_scoring(spark, training_dir):
    batch = to_pandas(serving.score_requests_batch(spark, training_dir), "request_id")
    refused_ids = run_reference_query(training_dir, "request_validation")[
        "request_id"
    ].to_pylist()
    assert set(batch.index[batch.outcome == "refused"]) == set(refused_ids)
    scored = batch[batch.outcome == "scored"].assign(
        p_costly=lambda pdf: pdf.prob_rejected.fillna(pdf.prob_high)
    )
    assert (
        (scored.decision_action == "review")
        == (scored.prob_rejected >= scored.threshold)
    ).all()
    streamed = to_pandas(
        streams.stream_score_requests(spark, training_dir), "request_id"
    )
    common_columns = streamed.columns.drop(["received_at", "client_host"])
    assert streamed[common_columns].equals(scored[common_columns])


def test_prediction_log_deduplicates_reruns_and_late_arrivals(
    spark, workspace, tmp_path
):
    deployment = workspace.deployment()
    output_dir = f"{tmp_path}/out"
    input_dir = f"{tmp_path}/in"
    reordered_body = json.dumps(
        json.loads(make_request_body(age="40")), sort_keys=True, indent=3
    )
    first_batch = [
        make_request("one", make_request_body()),
        make_request("one", make_request_body()),
        make_request("bad", "{"),
    ]
    second_batch = [
        *first_batch,
        make_request("two", reordered_body, received_at=NOON - timedelta(days=400)),
        make_request("risk", make_request_body("A"), "A"),
    ]
    score_requests(
        table(spark, "scoring_requests", first_batch), deployment, output_dir
    )
    for _ in range(2):
        table(spark, "scoring_requests", second_batch).write.mode("append").parquet(
            input_dir
        )
        log_df = score_request_stream(
            read_file_stream(spark, input_dir, "scoring_requests"),
            deployment,
            output_dir,
        )

    log_pdf = to_pandas(log_df, "request_id")
    assert log_pdf.index.tolist() == ["one", "risk", "two"] and log_pdf.id.is_unique
    assert log_pdf.probabilities["one"] == log_pdf.probabilities["two"]
    assert json.loads(log_pdf.request_payload["two"]) == json.loads(make_request_body())
    assert (
        json.loads(log_pdf.decision["one"])["threshold"] == deployment.threshold
        and log_pdf.decision["risk"] is None
    )
    assert log_pdf.model_version["one"] == deployment.models["B"].version
    (refusal,) = ScoringStore(spark, output_dir).refusals.read().collect()
    assert (refusal.request_body, refusal.errors) == ("{", [("body", "malformed")])


def test_scores_are_returned_when_log_write_fails(spark, workspace, tmp_path):
    (tmp_path / "prediction_log").write_text("a file where the folder should be")
    requests_df = table(
        spark, "scoring_requests", [make_request("one", make_request_body())]
    )
    run = score_requests(requests_df, workspace.deployment(), str(tmp_path))
    assert run.log_error is not None
    assert run.answers.first().decision_action in ("review", "submit")


def test_each_request_is_logged_with_total_batch_latency(spark, workspace, tmp_path):
    requests_df = table(
        spark,
        "scoring_requests",
        [make_request(request_id, make_request_body()) for request_id in "abc"],
    )
    result = predict_requests(requests_df, workspace.deployment())
    scoring_store = ScoringStore(spark, str(tmp_path))
    scoring_store.add_predictions(
        replace(result, seconds=1.5), workspace.deployment(), "only"
    )
    assert collect_as_dict(
        scoring_store.log.read(), "request_id", "latency_ms"
    ) == dict.fromkeys("abc", 1500)


def test_disabling_payloads_or_logging_does_not_change_scores(
    spark, workspace, tmp_path
):
    requests_df = table(
        spark,
        "scoring_requests",
        [
            make_request("one", make_request_body()),
            make_request("bad", make_request_body(age=-1)),
        ],
    )
    runs = [
        score_requests(
            requests_df, workspace.deployment(), f"{tmp_path}/{detail}", detail=detail
        )
        for detail in LogDetail
    ]
    assert len({tuple(sorted(run.answers.collect())) for run in runs}) == 1
    no_payload_store = ScoringStore(spark, f"{tmp_path}/{LogDetail.NO_PAYLOADS}")
    assert collect_as_dict(
        no_payload_store.log.read(), "request_id", "request_payload"
    ) == {"one": None}
    assert collect_as_dict(
        no_payload_store.refusals.read(), "request_id", "request_body"
    ) == {"bad": None}
    assert not (tmp_path / LogDetail.OFF).exists()


def test_linked_requests_meet_auc_target_and_match_drift_counts(spark, training_dir):
    linked = to_pandas(serving.score_linked_requests(spark, training_dir), "request_id")
    assert sorted(linked.index) == sorted(
        run_reference_query(training_dir, "stream_log_dedup")["request_id"].to_pylist()
    )
    assert (
        linked[linked.outcome == "refused"]
        .loc[:, "predicted_class":]
        .isna()
        .all(axis=None)
    )
    for key, labelled in linked.dropna(subset="actual_class").groupby("model"):
        is_costly = labelled.actual_class == MODELS[key].costly
        ranks = labelled.p_costly.rank()
        assert (ranks[is_costly].mean() - (is_costly.sum() + 1) / 2) / (
            ~is_costly
        ).sum() >= 0.58
    window = linked[linked.received_at >= linked.received_at.max() - timedelta(days=7)]
    drift = to_pandas(
        monitoring.saved_model_drift(spark, training_dir), "model", "class_name"
    )
    assert (
        drift.current_n.to_dict()
        == window.groupby(["model", "predicted_class"]).size().to_dict()
    )
    assert (
        drift.current_actual_n.to_dict()
        == window.groupby(["model", "actual_class"]).size().to_dict()
    )


def test_version_diff_evaluates_each_version_on_its_own_test_split(
    spark, training_dir, workspace, predictions
):
    diff = to_pandas(
        modelling.model_version_diff(spark, training_dir),
        "model",
        "measure_name",
        "subject_name",
    )
    assert (
        len(diff) == 80
        and (diff.value_delta == diff.candidate_value - diff.incumbent_value).all()
    )
    assert (
        diff.incumbent_value["B", "threshold", "Rejected"]
        == workspace.deployment().threshold
    )
    for key, test_pdf in predictions.items():
        recalls = diff.loc[key, "recall"]
        importance = diff.loc[key, "importance"].sort_values("candidate_rank")
        assert recalls.incumbent_value.to_dict() == pytest.approx(
            test_pdf.groupby("actual_class").is_correct.mean().to_dict()
        )
        assert (
            diff.candidate_value[key, "support"].sum()
            == recalls.candidate_rows.iloc[0]
            > len(test_pdf)
        )
        assert (
            0.40 <= recalls.candidate_value.mean() <= 0.65
            and importance.candidate_value.is_monotonic_decreasing
        )
    ratios = diff.loc["B", "selection_ratio"]
    assert ratios.new_fairness_gap.equals(
        (ratios.incumbent_value >= 0.8) & (ratios.candidate_value < 0.8)
    )


def test_promotion_and_rollback_reset_drift_baseline(spark, training_dir, predictions):
    stages = to_pandas(
        modelling.drift_baseline_reset(spark, training_dir), "stage_name", "feature"
    )
    initial = stages.loc["initial"]
    promoted = stages.loc["promoted"]
    test_pdf = predictions["B"]
    assert initial.drop(columns="psi").equals(
        stages.loc["rolled_back"].drop(columns="psi")
    )
    expected = (
        run_reference_query(training_dir, "feature_drift_psi")
        .to_pandas()
        .query("model == 'B'")
        .set_index("feature")
    )
    for name in ("initial", "rolled_back"):
        assert stages.psi[name].to_dict() == pytest.approx(expected.psi.to_dict())
    assert (stages.filter(like="predicted_").sum(axis=1) == stages.reference_rows).all()
    is_flagged = (
        test_pdf.prob_rejected[test_pdf.actual_class == "Rejected"]
        >= initial.threshold.iloc[0]
    )
    assert initial.reference_rows.iloc[0] == len(test_pdf)
    assert initial.baseline_recall.iloc[0] == pytest.approx(is_flagged.mean())
    assert (promoted.model_version != initial.model_version).all()
    assert (promoted.reference_end > initial.reference_end).all()


def test_ablation_detects_key_feature_and_target_leakage(ablation):
    variants = to_pandas(ablation.result(), "variant_name")
    gain = variants.balanced_accuracy - variants.balanced_accuracy["clean"]
    assert gain["no_billed_amount"] <= -0.02 and gain["leak_approved_amount"] >= 0.15
    assert sorted(variants.n_features) == [22, 26, 27, 28, 29, 30, 30]
