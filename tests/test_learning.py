"""Test learners and explanations against brute-force references on a small synthetic dataset with a known signal."""

from __future__ import annotations

import json
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length

from careledger.domain import CLAIM_OUTCOME
from careledger.models import boosting, learners, selection
from careledger.models.batches import _dictionary_encode, unpack_batch
from careledger.models.calibration import Sigmoid, fit_sigmoids
from careledger.models.classifier import Classifier
from careledger.models.encoding import fit_encoding
from careledger.models.selection import choose_estimator
from careledger.operators.metrics import reliability, summary_metrics
from careledger.plans.evaluation import compare_calibration
from careledger.queries import evaluation
from tests.comparing import assert_same_table, with_row_counter, run_reference_query

SPEC = replace(
    CLAIM_OUTCOME, numeric=("amount", "echo", "constant"), categorical=("ward",)
)
COLUMNS = "visit_id bigint, amount double, echo double, constant double, ward string, target_claim_status string"


def make_training_data(size, seed, wards):
    """Generate noisy rows where mid-range amounts are rejected and ward "b" is pending. `echo` is a noisy copy of `amount`."""
    rng = np.random.default_rng(seed)
    amount = rng.uniform(0, 10, size)
    ward = rng.choice(wards, size, p=[0.5, 0.3, 0.192, 0.004, 0.004])
    label = np.where(
        (amount > 4) & (amount < 6),
        "Rejected",
        np.where(ward == "b", "Pending", "Paid"),
    )
    label = np.where(rng.random(size) < 0.3, rng.choice(SPEC.classes, size), label)
    noisy_amount = [
        None if rng.random() < 0.01 else float(x + rng.normal(0, 0.05)) for x in amount
    ]
    return list(
        zip(
            range(size),
            amount.tolist(),
            noisy_amount,
            [3.0] * size,
            ward.tolist(),
            label.tolist(),
        )
    )


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(
        make_training_data(2000, 1, ["a", "b", "c", "rare", "rarer"]), COLUMNS
    ).cache()


@pytest.fixture(scope="module")
def held_out(spark):
    return spark.createDataFrame(
        make_training_data(600, 2, ["a", "b", "unseen", "rare", None]), COLUMNS
    ).cache()


@pytest.fixture(scope="module")
def training(train):
    return learners.EncodedTrainingSet.of(train, SPEC, fit_encoding(train, SPEC))


@pytest.fixture(scope="module")
def models(training):
    gbm = Classifier(
        SPEC, training.encoding, "gbm", learners.fit_trees(training, max_trees=8)
    )
    return {"gbm": gbm} | {
        name: Classifier.fit(training, name) for name in ("logreg", "majority")
    }


def collect_column(df, expression):
    return np.array(
        [row[0] for row in df.orderBy("visit_id").select(expression).collect()]
    )


def collect_codes(df, encoding):
    return collect_column(encoding.with_codes(df), "codes")


def softmax(logits):
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def test_encodes_null_rare_and_unseen_values_using_training_statistics(spark, training):
    wards = ["a", "b", None, "rare", "rarer", "never seen"]
    df = spark.createDataFrame(
        [(i, None, 1e308, 3.0, ward, None) for i, ward in enumerate(wards)], COLUMNS
    )
    codes, (amount, echo, _) = (
        collect_codes(df, training.encoding),
        training.encoding.numbers,
    )
    assert codes[:, 3].tolist() == [0, 1, 0, 3, 3, 4]
    assert codes[0, :3].tolist() == pytest.approx(
        [(amount.fill - amount.center) / amount.scale, 1e308 / echo.scale, 0]
    )


def test_scoring_codegen_does_not_inline_levels_or_scaling_constants(
    spark, models, capsys
):
    session = spark.newSession()
    # Disable AQE because an adaptive plan shows no generated code until it has run.
    session.conf.set("spark.sql.adaptive.enabled", "false")
    models["gbm"].predict(
        session.createDataFrame(make_training_data(5, 2, ["a"] * 5), COLUMNS)
    ).explain("codegen")
    generated_code = capsys.readouterr().out
    assert "processNext" in generated_code and "keyArray()" not in generated_code
    assert repr(models["gbm"].encoding.numbers[0].center)[:10] not in generated_code


def test_predict_returns_valid_probabilities_on_score_overflow(spark, models):
    extreme_rows = [
        (1, 1.7e308, 0.0, 3.0, "a", None),
        (2, 1.7e308, -1.7e308, 3.0, "a", None),
    ]
    steep_scores = [
        replace(score, slopes=[slope] * 3)
        for score, slope in zip(models["logreg"].scores, (9.0, -9.0, 0.0))
    ]
    for sigmoids in (None, [Sigmoid(2.0, -1.0)] * 3):
        model = replace(models["logreg"], scores=steep_scores, sigmoids=sigmoids)
        probabilities = collect_column(
            model.predict(spark.createDataFrame(extreme_rows, COLUMNS)), "probabilities"
        )
        assert (
            probabilities.sum(axis=1) == pytest.approx(1)
            and probabilities[0].argmax() == 0
        )


def test_high_cardinality_rare_levels_are_not_stored_in_encoding(
    spark, train, monkeypatch
):
    monkeypatch.setattr("careledger.models.encoding.MAX_FREQUENT_LEVELS", 10)
    typos_df = train.withColumn(
        "ward", expr("if(visit_id % 2 = 0, 'a', concat('typo ', visit_id))")
    )
    encoding = fit_encoding(typos_df, SPEC)
    assert encoding.levels[0].frequent == ["a"]
    assert collect_codes(typos_df, encoding)[:, 3].tolist() == [0, 1] * 1000


def test_categorical_cardinality_does_not_affect_numeric_splits(spark):
    df = spark.createDataFrame(make_training_data(10_000, 3, ["a"] * 5), COLUMNS)

    def fit_tree_splits(num_wards):
        train_df = df.withColumn("ward", (col("visit_id") % num_wards).cast("string"))
        training = learners.EncodedTrainingSet.of(
            train_df, SPEC, fit_encoding(train_df, SPEC)
        )
        booster = learners.fit_gbt_model(training, 2, max_trees=2)
        assert (len(training.encoding.levels[0].frequent), booster.getMaxBins()) == (
            num_wards,
            learners.BINS,
        )
        return [
            tree.splits
            for tree in learners.extract_boosted_score(booster, training).trees
        ]

    assert fit_tree_splits(500) == fit_tree_splits(1)


@pytest.mark.parametrize("rotated_levels", [1, 16])
def test_linear_fit_converges_to_objective_minimum(
    train, held_out, training, monkeypatch, rotated_levels
):
    monkeypatch.setattr(learners, "_ROTATED_LEVELS", rotated_levels)

    def build_design_matrix(df):
        codes = collect_codes(df, training.encoding)
        return np.column_stack(
            [codes[:, :3], codes[:, 3:] == np.arange(4), np.ones(len(codes))]
        )

    x = build_design_matrix(train)
    y = collect_column(train, SPEC.label)[:, None] == np.array(SPEC.classes)
    weights = learners.LOSS_WEIGHT * y @ (len(y) / (3 * y.sum(axis=0)))
    penalty = np.tile(np.append(np.ones(x.shape[1] - 1), 0), 3)
    beta = np.zeros(penalty.size)
    for _ in range(25):
        p = softmax(x @ beta.reshape(3, -1).T)
        curvature = weights[:, None, None] * p[:, :, None] * (np.eye(3) - p[:, None, :])
        hessian = np.einsum("nab,ni,nj->aibj", curvature, x, x).reshape(
            beta.size, -1
        ) + np.diag(penalty)
        beta -= np.linalg.pinv(hessian, 1e-12) @ (
            (((p - y).T * weights) @ x).ravel() + penalty * beta
        )
    model = Classifier(SPEC, training.encoding, "logreg", learners.fit_linear(training))
    actual = collect_column(model.predict(held_out), "probabilities")
    np.testing.assert_allclose(
        actual,
        softmax(build_design_matrix(held_out) @ beta.reshape(3, -1).T),
        rtol=0.002,
    )


def test_linear_fit_runs_few_jobs_without_building_row_vectors(
    spark, training, monkeypatch
):
    monkeypatch.delattr(learners.EncodedTrainingSet, "vectors")
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "linear")
    try:
        learners.fit_linear(training)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("linear")) <= 20


@pytest.mark.parametrize("class_index", [1, 2])
def test_exported_tree_scores_match_spark_model(held_out, training, class_index):
    booster = learners.fit_gbt_model(training, class_index, max_trees=5)
    expected = collect_column(
        booster.transform(training.encoding.with_features(held_out)), "probability"
    )[:, 1]
    margins = learners.extract_boosted_score(booster, training).margin(
        collect_codes(held_out, training.encoding).T
    )
    np.testing.assert_allclose(1 / (1 + np.exp(-margins)), expected, rtol=1e-12)


def test_trees_and_early_stopping_match_spark_ml_for_all_classes(held_out, training):
    codes = collect_codes(held_out, training.encoding).T
    scores = learners.fit_trees(training, max_trees=14)
    for class_index, score in enumerate(scores):
        expected = learners.extract_boosted_score(
            learners.fit_gbt_model(training, class_index, max_trees=14), training
        )
        assert len(score.trees) == len(expected.trees)
        np.testing.assert_allclose(
            score.margin(codes), expected.margin(codes), atol=1e-9
        )


def test_boosting_shares_jobs_across_classes_and_unpersists_rdds(spark, training):
    sc = spark.sparkContext
    cached_rdd_ids = set(sc._jsc.getPersistentRDDs())
    sc.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        learners.fit_trees(training, max_trees=4)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("boosting")) <= 3 * 4 + 2
    assert set(sc._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_trees_are_independent_of_partitioning_caching_and_unused_features(
    spark, monkeypatch
):
    df = spark.createDataFrame(make_training_data(15_000, 4, ["a"] * 5), COLUMNS)
    ward_expr = expr(
        "if(target_claim_status = 'Pending' and visit_id % 2 = 0, 'b', string(visit_id % 300))"
    )
    df = df.withColumn("ward", ward_expr)
    subset_spec = replace(SPEC, numeric=("echo",))
    encoding = fit_encoding(df, SPEC)
    training = learners.EncodedTrainingSet.of(df, subset_spec, encoding)
    expected = learners.fit_trees(training, max_trees=4)
    codes = collect_codes(df, training.encoding).T
    monkeypatch.setattr("careledger.models.boosting._TREES_PER_CACHE", 1)
    repartitioned = learners.EncodedTrainingSet.of(
        df.repartition(5, "amount"), SPEC, encoding
    ).restricted_to(subset_spec)
    for score, expected_score in zip(
        learners.fit_trees(repartitioned, max_trees=4), expected, strict=True
    ):
        np.testing.assert_allclose(
            score.margin(codes), expected_score.margin(codes), atol=1e-9
        )


def test_tree_variants_share_jobs_and_match_separate_fits(
    spark, held_out, training, monkeypatch
):
    specs = [SPEC, replace(SPEC, numeric=("echo",)), replace(SPEC, categorical=())]
    sc = spark.sparkContext
    separate_fits = [
        learners.fit_trees(training.restricted_to(spec), max_trees=4) for spec in specs
    ]
    monkeypatch.setattr("careledger.models.boosting._TREES_PER_CACHE", 2)
    sc.setLocalProperty("spark.jobGroup.id", "variants")
    try:
        joint_fits = learners.fit_tree_variants(training, specs, max_trees=4)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("variants")) <= 3 * 4 + 2
    for spec, scores, expected in zip(specs, joint_fits, separate_fits, strict=True):
        codes = collect_codes(held_out, training.restricted_to(spec).encoding).T
        for score, expected_score in zip(scores, expected, strict=True):
            assert [tree.splits for tree in score.trees] == [
                tree.splits for tree in expected_score.trees
            ]
            np.testing.assert_allclose(
                score.margin(codes), expected_score.margin(codes), atol=1e-9
            )


def test_short_fit_recomputes_at_most_two_uncached_trees_per_pass(
    training, monkeypatch
):
    uncached_tree_counts = []
    original_advance = boosting._Booster.advance

    def spy_advance(booster, *totals):
        uncached_tree_counts.append(len(booster.trees) - booster.cached_trees)
        original_advance(booster, *totals)

    monkeypatch.setattr(boosting._Booster, "advance", spy_advance)
    assert (
        max(len(score.trees) for score in learners.fit_trees(training, max_trees=6))
        == 6
    )
    assert max(uncached_tree_counts) <= 2


def test_training_rows_are_stored_in_few_compressed_batches(train, training):
    num_batches, num_rows, num_bytes = training.stored.agg(
        count("*"), F.sum("records"), F.sum(length("values"))
    ).first()
    expected = collect_codes(train, training.encoding)
    assert (
        num_batches <= train.rdd.getNumPartitions()
        and num_rows == len(expected)
        and num_bytes < expected.nbytes
    )
    stored_codes = np.hstack([codes for codes, *_ in training.batches().collect()]).T
    assert sorted(stored_codes.tolist()) == sorted(expected.tolist())


@pytest.mark.parametrize(
    ("distinct", "place_bytes"), [(1, 1), (256, 1), (257, 2), (65_537, 4)]
)
def test_dictionary_encoding_deduplicates_values_and_round_trips_exactly(
    distinct, place_bytes
):
    num_rows = 70_000
    matrix = np.stack(
        [
            np.arange(num_rows) % distinct / 7,
            np.resize([0.0, -0.0, math.inf, math.nan], num_rows),
        ]
    )
    encoded = _dictionary_encode(matrix)
    assert len(encoded) == 8 * (2 + distinct + 4) + num_rows * (place_bytes + 1)
    assert unpack_batch(2, num_rows, encoded).tobytes() == matrix.tobytes()


def test_trees_outperform_linear_model_on_nonlinear_signal(held_out, models):
    def compute_accuracy(name):
        return np.mean(
            collect_column(
                models[name].outcomes(held_out),
                col("actual_class") == col("predicted_class"),
            )
        )

    assert compute_accuracy("gbm") > 0.6 > compute_accuracy("logreg")


def test_candidate_metrics_from_counts_match_row_level_metrics(
    held_out, training, models, capsys
):
    df = held_out.withColumn("split_name", expr("if(visit_id % 3 = 0, 'val', 'test')"))
    metrics_df = selection._evaluate_classifiers(df, training.encoding, models)
    metrics_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "ArrowEvalPython" not in plan
    actual = {(row.candidate, row.split_name): row[3:] for row in metrics_df.collect()}
    assert len(actual) == 2 * len(models)
    for name, model in models.items():
        for row in summary_metrics(
            model.outcomes(df), ["model", "split_name"]
        ).collect():
            assert actual[name, row.split_name] == pytest.approx(row[2:], abs=1e-12)


def test_calibrated_majority_model_predicts_base_rates_for_all_rows(held_out, models):
    predictions_df = models["majority"].calibrate(held_out).predict(held_out)
    ((label, probabilities),) = (
        predictions_df.select("predicted_class", "probabilities").distinct().collect()
    )
    assert label == "Paid"
    assert probabilities == pytest.approx(
        [np.mean(collect_column(held_out, SPEC.label) == c) for c in SPEC.classes],
        abs=0.01,
    )


def test_compare_calibration_computes_both_stages_in_single_scan(held_out, models):
    uncalibrated, (df, rows_read) = models["gbm"], with_row_counter(held_out)
    calibrated = replace(
        uncalibrated,
        sigmoids=[Sigmoid(0.5, -1.0), Sigmoid(2.0, 0.3), Sigmoid(1.0, -0.2)],
    )
    actual_df = compare_calibration([calibrated], df)
    for stage, model in (("uncalibrated", uncalibrated), ("calibrated", calibrated)):
        expected = reliability(model.outcomes(held_out), ["model"]).toArrow()
        assert_same_table(
            actual_df.where(col("stage") == stage).drop("stage"), expected
        )
    assert rows_read.value == 600


def test_model_round_trips_through_json(models):
    for model in models.values():
        calibrated = replace(model, sigmoids=[Sigmoid(0.1, -1 / 3)] * 3)
        assert (
            Classifier.from_document(json.loads(json.dumps(calibrated.to_document())))
            == calibrated
        )


def test_recalibration_matches_newtons_method(spark, data_dir):
    claims = (
        run_reference_query(data_dir, "predictions_with_outcomes")
        .to_pandas()
        .query("model == 'B'")
        .set_index("id")
    )
    logged_scores = run_reference_query(data_dir, "_logged_scores").to_pandas()
    scores = logged_scores.pivot(index="id", columns="class_name", values="score")
    val, test = (
        claims[claims.split_name == name].sort_index() for name in ("val", "test")
    )
    calibrated = pd.DataFrame()
    for name in SPEC.classes:
        x = np.column_stack([scores[name][val.index], np.ones(len(val))])
        positive = val.actual_class == name
        target = np.where(
            positive,
            (positive.sum() + 1) / (positive.sum() + 2),
            1 / ((~positive).sum() + 2),
        )
        beta = np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ beta))
            beta -= np.linalg.solve((x.T * p * (1 - p)) @ x, x.T @ (p - target))
        calibrated[name] = 1 / (
            1 + np.exp(-beta[0] * scores[name][test.index] - beta[1])
        )
    actual = (
        evaluation.sigmoid_recalibration(spark, data_dir)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    assert actual.actual_class.to_dict() == test.actual_class.to_dict()
    np.testing.assert_allclose(
        actual.filter(like="prob_"),
        calibrated.div(calibrated.sum(axis=1), axis=0),
        atol=1e-9,
    )


def test_calibration_fits_one_row_per_distinct_score_under_perfect_separation(
    spark, monkeypatch
):
    row_counts = []
    original_fit = GeneralizedLinearRegression.fit

    def spy_fit(estimator, train_df):
        row_counts.append(train_df.count())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(GeneralizedLinearRegression, "fit", spy_fit)
    df = spark.range(5000).selectExpr(
        "array(if(id < 1000, 1d, 0d)) as s", "if(id < 1000, 'Paid', null) as actual"
    )
    (sigmoid,) = fit_sigmoids(df, "s", "actual", ["Paid"])
    assert (sigmoid.intercept, sigmoid.intercept + sigmoid.slope) == pytest.approx(
        (-math.log(4001), math.log(1001))
    )
    assert row_counts == [2]


def test_calibration_has_zero_slope_for_constant_or_empty_input(spark):
    df = spark.createDataFrame(
        [([0.3], "Paid"), ([0.3], "Paid"), ([0.3], "Other")],
        "s array<double>, actual string",
    )
    mean = (2 * 3 / 4 + 1 / 3) / 3
    assert fit_sigmoids(df, "s", "actual", ["Paid"]) == [
        Sigmoid(0, pytest.approx(math.log(mean / (1 - mean))))
    ]
    assert fit_sigmoids(df.limit(0), "s", "actual", ["Paid"]) == [Sigmoid(0, 0)]


@pytest.mark.parametrize(
    ("logreg", "gbm", "expected"),
    [
        ((0.45, 0.4), (0.45, 0.5), "logreg"),
        ((0.40, 0.4), (0.45, 0.4), "gbm"),
        ((0.35, 0.4), (0.34, 0.4), "majority"),
        ((0.40, 0.4), (0.45, 0.3), "majority"),
    ],
)
def test_learned_model_is_selected_only_if_it_clearly_beats_both_baselines(
    logreg, gbm, expected
):
    scores = {
        "majority": (1 / 3, 0.2),
        "simple_rule": (0.4, 0.3),
        "logreg": logreg,
        "gbm": gbm,
    }
    metrics = {
        name: {"test": {"balanced_accuracy": accuracy, "macro_f1": f1}}
        for name, (accuracy, f1) in scores.items()
    }
    assert choose_estimator(metrics) == expected
