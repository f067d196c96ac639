"""Training, explainability and retraining queries for the visit risk and claim outcome models."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from careledger.domain import (
    CLAIM_ONLY_INPUTS,
    CLAIM_OUTCOME,
    MODELS,
    VISIT_RISK,
    ModelSpec,
)
from careledger.functions.lists import explode_rows
from careledger.models import explanations, selection, trials
from careledger.models.classifier import Classifier, probability_columns
from careledger.models.encoding import fit_encoding
from careledger.models.store import ModelStore, SavedModel
from careledger.operators.log_windows import LAST_WEEK
from careledger.operators.metrics import SUMMARY_METRICS
from careledger.operators.outcomes import get_window_outcomes
from careledger.plans.evaluation import compare_calibration, run_evaluation
from careledger.plans.explanation import publish_attributions
from careledger.plans.retraining import (
    extended_frame,
    promote,
    retrain,
    roll_back,
    run_shadow,
    train_candidate,
)
from careledger.plans.serving_config import (
    build_model_entry,
    prepare_for_serving,
    build_serving_config,
)
from careledger.plans.training import publish_encoding, train_and_save
from careledger.plans.version_diff import Side, compare_versions
from careledger.plans.version_drift import monitor_active_version
from careledger.queries.inputs import read_log, read_spine
from careledger.queries.workspace import Workspace
from careledger.runtime import checkpoint, run_in_parallel, new_scratch_path
from careledger.sources.tables import read_raw_records, read_records


def preprocessing_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's imputation value, scaling and category levels, fitted on the train split."""
    data = Workspace(spark, data_dir).data
    statistics = publish_encoding(
        data, CLAIM_OUTCOME, new_scratch_path(spark, "encoding")
    )
    is_claim_only = col("feature").isin(*CLAIM_ONLY_INPUTS).alias("b_only")
    return statistics.select(
        "feature", "level_value", is_claim_only, *statistics.columns[2:]
    )


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the majority-class and rule-based baselines that a trained model must beat."""
    return selection.evaluate_baselines(read_spine(spark, data_dir))


def _predict_with_claim_candidate(
    spark: SparkSession, data_dir: str, estimator: str
) -> DataFrame:
    data = Workspace(spark, data_dir).data
    outcomes = Classifier.fit(
        selection.training_set(data, CLAIM_OUTCOME), estimator
    ).outcomes(data.part("test"))
    return outcomes.select(
        "visit_id",
        "actual_class",
        "predicted_class",
        *probability_columns(CLAIM_OUTCOME),
    )


def claim_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uncalibrated test predictions from the logistic regression candidate for claim outcome."""
    return _predict_with_claim_candidate(spark, data_dir, "logreg")


def claim_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uncalibrated test predictions from gradient-boosted trees, which can fit the peak in mid-sized claims."""
    return _predict_with_claim_candidate(spark, data_dir, "gbm")


def candidate_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for two baselines and two trained candidates per model, flagging the selected one."""
    data = Workspace(spark, data_dir).data
    encoding = fit_encoding(data.part("train"), CLAIM_OUTCOME)

    def evaluate_candidates(spec: ModelSpec) -> selection.CandidateComparison:
        return selection.compare_candidates(
            data, selection.training_set(data, spec, encoding)
        )

    rows = (
        {
            "model": comparison.chosen.spec.key,
            "candidate": candidate,
            "test_rows": lit(split_metrics["test"]["split_rows"]).cast("bigint"),
            **{name: split_metrics["test"][name] for name in SUMMARY_METRICS},
            "train_accuracy": split_metrics["train"]["accuracy"],
            "val_accuracy": split_metrics["val"]["accuracy"],
            "is_chosen": candidate == comparison.chosen.estimator,
        }
        for comparison in run_in_parallel(
            spark, *[partial(evaluate_candidates, spec) for spec in MODELS.values()]
        )
        for candidate, split_metrics in comparison.metrics.items()
    )
    return spark.range(1).select(explode_rows(rows))


def train_visit_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, calibrate and save the model that predicts visit risk at admission, and return its test predictions."""
    return Workspace(spark, data_dir).train(VISIT_RISK).test_predictions


def train_claim_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, calibrate and save the model that predicts the insurer's decision, and return its test predictions."""
    return Workspace(spark, data_dir).train(CLAIM_OUTCOME).test_predictions


def model_evaluation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export evaluation reports for both saved models and return the threshold sweep on validation and test."""
    workspace = Workspace(spark, data_dir)
    sweep = run_evaluation(
        workspace.models(),
        workspace.data_with_results(),
        new_scratch_path(spark, "evaluation"),
    )
    return sweep.select(
        *("split_name", "threshold_pct", "claims"),
        col("costly_total").alias("rejected_claims"),
        col("leakage_total").alias("rejected_leakage"),
        *("flagged", "caught", "leakage_recovered", "net_recovered", "is_chosen"),
    )


def saved_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sign-off row per saved model, with accuracy per split and test metrics against the baselines."""
    workspace = Workspace(spark, data_dir)
    summaries = [
        selection.model_summary(model, workspace.data) for model in workspace.models()
    ]
    return reduce(DataFrame.unionByName, summaries)


def calibration_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted and observed frequencies on the test split, before and after calibration."""
    workspace = Workspace(spark, data_dir)
    return compare_calibration(workspace.models(), workspace.data.part("test"))


def leakage_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the tree-based claim model with feature groups removed or leaky features added."""
    return selection.run_ablation(Workspace(spark, data_dir).data_with_results())


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's drop in balanced accuracy when one feature is permuted across the test split."""
    workspace = Workspace(spark, data_dir)
    test_df = workspace.data.part("test")
    jobs = [
        partial(explanations.input_importance, model, test_df)
        for model in workspace.models()
    ]
    return reduce(DataFrame.unionByName, run_in_parallel(spark, *jobs))


def shapley_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley values for each test claim's rejection score, with the full train split as background data."""
    workspace = Workspace(spark, data_dir)
    return publish_attributions(
        workspace.claim_model(), workspace.data, new_scratch_path(spark, "attributions")
    )


def example_claim_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight feature attributions for a true positive, a false positive and a low-risk paid claim."""
    workspace = Workspace(spark, data_dir)
    data = workspace.data
    return explanations.explained_examples(
        workspace.claim_model(), data.part("test"), data.part("train")
    )


def train_serve_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test visit with a newly fitted model and as a JSON request to its saved copy. Fails on a mismatch."""
    data = Workspace(spark, data_dir).data
    store = ModelStore(spark, new_scratch_path(spark, "parity-models"))
    encoding = fit_encoding(data.part("train"), CLAIM_OUTCOME)

    def compare(spec: ModelSpec) -> DataFrame:
        run = train_and_save(data, spec, store, encoding=encoding)
        return trials.require_parity(
            trials.compare_serving_parity(
                run.fitted, run.saved.classifier, data.part("test")
            )
        )

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(spark, *[partial(compare, spec) for spec in MODELS.values()]),
    )


def shadow_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare served predictions with the saved model's on last month's claim requests, at equal alert volume."""
    log = read_log(spark, data_dir)
    records = read_records(spark, data_dir)
    return run_shadow(
        Workspace(spark, data_dir).claim_model(),
        log,
        records,
        new_scratch_path(spark, "shadow"),
    )


def what_if_case_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test claim's rejection risk as is and with older patients, more emergencies and higher tariffs."""
    workspace = Workspace(spark, data_dir)
    return trials.simulate_case_mix_shift(
        workspace.claim_model(), workspace.data.part("test"), trials.CaseMixShift()
    )


def _copy_model_to_store(store: ModelStore, saved_model: SavedModel) -> SavedModel:
    with store.saving(saved_model.classifier, saved_model.manifest) as copied_model:
        return copied_model


def _create_claim_serving_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """Deploy the saved claim model to a scratch store, accepting the category levels it was trained on."""
    workspace = Workspace(spark, data_dir)
    store = ModelStore(spark, new_scratch_path(spark, "retraining"))
    incumbent = _copy_model_to_store(store, workspace.saved(CLAIM_OUTCOME))
    entry = build_model_entry(
        incumbent, prepare_for_serving(incumbent, workspace.data_with_results())
    )
    known_values = {
        encoder.name: encoder.frequent
        for encoder in incumbent.classifier.encoding.levels
    }
    store.activate(build_serving_config({CLAIM_OUTCOME.key: entry}, known_values))
    return store


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the claim model with the extract merged in, and promote it if it passes a shadow run."""
    records = read_records(spark, data_dir)
    extract = read_raw_records(spark, data_dir)
    store = _create_claim_serving_store(spark, data_dir)
    return retrain(
        store,
        records,
        extract,
        read_log(spark, data_dir),
        new_scratch_path(spark, "snapshots"),
    )


def model_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare saved models to versions retrained with the extract on metrics, threshold, fairness and importance."""
    workspace = Workspace(spark, data_dir)
    store = ModelStore(spark, new_scratch_path(spark, "versions"))
    records = read_records(spark, data_dir)
    extract = read_raw_records(spark, data_dir)
    extend_data = partial(
        extended_frame,
        records,
        extract,
        workspace.data.months,
        new_scratch_path(spark, "snapshots"),
    )
    saved_models, (extended_data, extended_with_results) = run_in_parallel(
        spark, workspace.all_saved, extend_data
    )
    incumbents = {
        key: _copy_model_to_store(store, model).version
        for key, model in zip(MODELS, saved_models)
    }
    training_jobs = [
        partial(train_and_save, extended_data, spec, store, is_candidate=True)
        for spec in MODELS.values()
    ]
    candidates = {
        key: run.saved.version
        for key, run in zip(MODELS, run_in_parallel(spark, *training_jobs))
    }
    sides = Side(incumbents, workspace.data_with_results()), Side(
        candidates, extended_with_results
    )
    comparison = compare_versions(store, *sides, new_scratch_path(spark, "comparison"))
    return comparison.drop("incumbent_version", "candidate_version")


def drift_baseline_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check last week's claims for drift against the active baseline: initially, after promotion and after rollback."""
    records = read_records(spark, data_dir)
    extract = read_raw_records(spark, data_dir)
    store = _create_claim_serving_store(spark, data_dir)
    report_dir = new_scratch_path(spark, "drift-report")
    window_df = LAST_WEEK.rows(read_log(spark, data_dir))
    outcomes = checkpoint(get_window_outcomes(window_df, records))

    def check_drift(stage_name: str) -> DataFrame:
        drift_df = monitor_active_version(
            window_df, outcomes, store.deployment(), report_dir
        )
        return drift_df.select(lit(stage_name).alias("stage_name"), "*")

    initial_df = check_drift("initial")
    candidate, threshold = train_candidate(
        store, records, extract, new_scratch_path(spark, "snapshots")
    )
    promote(store, candidate, threshold, {"reason": "rehearsal"})
    promoted_df = check_drift("promoted")
    roll_back(store, "end of the rehearsal")
    return initial_df.unionByName(promoted_df).unionByName(check_drift("rolled_back"))
