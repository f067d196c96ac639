"""Model selection. A learned model is selected only if it clearly outperforms two trivial baselines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, when

from careledger.catalogue import require_no_leakage
from careledger.domain import CLAIM_OUTCOME, MODELS, ModelSpec
from careledger.functions.derived import billed_band
from careledger.functions.lists import explode_rows, is_not_true, lookup, alias_columns
from careledger.models.batches import sum_partials
from careledger.models.classifier import Classifier
from careledger.models.encoding import Encoding, fit_encoding
from careledger.models.learners import (
    LEARNERS,
    EncodedTrainingSet,
    fit_tree_variants,
    majority_class,
)
from careledger.models.scorers import class_margins
from careledger.operators.history import INSURER_HISTORY, PATIENT_HISTORY
from careledger.operators.metrics import (
    SUMMARY_METRICS,
    summary_metrics,
    summary_metrics_from_counts,
)
from careledger.operators.splits import SPLITS, SplitFrame, TimeSplit
from careledger.runtime import checkpoint, run_in_parallel, create_literal_df, staged

CANDIDATES = ("majority", "simple_rule", "logreg", "gbm")
# Minimum balanced accuracy gain that a learned candidate needs over the majority-class baseline.
MIN_GAIN = 0.02

TARGET_LEAKAGE_COLUMNS = ("approved_amount", "payment_days")
_REMOVED_INPUTS = {
    "clean": (),
    "no_risk_score": ("risk_score",),
    "no_provider_history": INSURER_HISTORY,
    "no_patient_history": PATIENT_HISTORY,
    "no_billed_amount": ("billed_amount", "log_billed_amount", "billed_band"),
}

_SCORE_KEYS = ("model", "candidate", "split_name")

Metrics = Mapping[str, Mapping[str, Mapping[str, float]]]
"""`summary_metrics` by candidate and split."""


def simple_rule(spec: ModelSpec) -> Column:
    """Return the rule-based baseline prediction: every visit is low risk, and only mid-sized claims are rejected."""
    if spec.key != CLAIM_OUTCOME.key:
        return lit("Low")
    return when(billed_band(col("billed_amount")) == "15k-30k", "Rejected").otherwise(
        "Paid"
    )


def _prediction_fields(
    spec: ModelSpec, candidate: str, label_col: str, predicted: object
) -> dict[str, object]:
    return {
        "model": spec.key,
        "candidate": candidate,
        "actual_class": col(label_col),
        "predicted_class": predicted,
    }


def _evaluate_predictions(
    labelled_df: DataFrame, predictions: list[dict[str, object]]
) -> DataFrame:
    return summary_metrics(
        labelled_df.select("split_name", explode_rows(predictions)), list(_SCORE_KEYS)
    )


def evaluate_baselines(spine: DataFrame) -> DataFrame:
    """Compute the summary metrics of both baselines for each model and split."""
    targets = [spec.target for spec in MODELS.values()]
    visits = checkpoint(spine.select("visit_date", "billed_amount", *targets))
    split = TimeSplit.of(visits)
    count_exprs = [
        array(*[count_if(col(spec.target) == name) for name in spec.classes])
        for spec in MODELS.values()
    ]
    predictions = []
    for spec, counts in zip(
        MODELS.values(), visits.filter(split.holds("train")).agg(*count_exprs).first()
    ):
        predictions.append(
            _prediction_fields(
                spec,
                "majority",
                spec.target,
                majority_class(dict(zip(spec.classes, counts))),
            )
        )
        predictions.append(
            _prediction_fields(spec, "simple_rule", spec.target, simple_rule(spec))
        )
    return _evaluate_predictions(split.label(visits), predictions)


def _compute_confusion_counts(
    labelled_df: DataFrame,
    encoding: Encoding,
    classifiers: Mapping[str, Classifier],
    **rules: Column | str,
) -> DataFrame:
    """Compute confusion counts in one pass for classifiers that share a training set and for any `rules`.

    Features are sent to the Python workers once for all classifiers, and only per-batch counts are returned.
    """
    spec = next(iter(classifiers.values())).spec
    classes = list(spec.classes)
    encoder = encoding.encoder
    scorers = {
        name: (model.scores, encoding.positions_of(model.encoding))
        for name, model in classifiers.items()
    }

    def count_predictions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = encoder(batch.columns)
            predictions = batch.select(batch.column_names[encoder.width :])
            for name, (scores, positions) in scorers.items():
                class_indices = class_margins(scores, codes[positions]).argmax(axis=0)
                predictions = predictions.append_column(
                    name, pa.array(classes).take(class_indices)
                )
            groups = pa.table(predictions).group_by(
                predictions.column_names, use_threads=False
            )
            yield from groups.aggregate([([], "count_all")]).to_batches()

    passthrough_cols = {
        "split_name": col("split_name"),
        "actual_class": col(spec.label),
        **rules,
    }
    schema = (
        "".join(f"{name} string, " for name in (*passthrough_cols, *scorers))
        + "count_all bigint"
    )
    counts = encoding.input_table(
        labelled_df, *alias_columns(passthrough_cols)
    ).mapInArrow(count_predictions, schema)
    predictions = explode_rows(
        _prediction_fields(spec, name, "actual_class", col(name))
        for name in (*scorers, *rules)
    )
    return counts.select("split_name", col("count_all").alias("n"), predictions)


def _evaluate_classifiers(
    labelled_df: DataFrame,
    encoding: Encoding,
    classifiers: Mapping[str, Classifier],
    **rules: Column | str,
) -> DataFrame:
    return summary_metrics_from_counts(
        _compute_confusion_counts(labelled_df, encoding, classifiers, **rules),
        list(_SCORE_KEYS),
    )


def _compute_training_confusion_counts(
    training: EncodedTrainingSet, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Compute confusion counts on the training set, reusing its already encoded batches."""
    spec = training.spec
    num_classes = len(training.spec.classes)
    scorers = [classifier.scores for classifier in classifiers.values()]

    def count_predictions(batch: tuple) -> tuple[np.ndarray, ...]:
        codes, labels, *_ = batch
        cell_ids = (
            class_margins(scores, codes).argmax(axis=0) * num_classes + labels
            for scores in scorers
        )
        return tuple(
            np.bincount(ids, minlength=num_classes**2).reshape(num_classes, num_classes)
            for ids in cell_ids
        )

    rows = [
        (spec.key, name, spec.classes[predicted], spec.classes[actual], int(n))
        for name, counts in zip(
            classifiers, sum_partials(training.batches().map(count_predictions))
        )
        for (predicted, actual), n in np.ndenumerate(counts)
        if n
    ]
    schema = "model string, candidate string, predicted_class string, actual_class string, n bigint"
    return create_literal_df(training.stored.sparkSession, rows, schema).withColumn(
        "split_name", lit("train")
    )


def _evaluate_candidates(
    data: SplitFrame, training: EncodedTrainingSet, fitted: Mapping[str, Classifier]
) -> DataFrame:
    """Evaluate the simple rule and the classifiers on every split, encoding only rows not already in `training`."""
    spec = training.spec
    unseen_df = data.rows.filter(
        is_not_true(data.split.holds("train") & col(spec.label).isin(*spec.classes))
    )
    rule_df = data.rows.select(
        "split_name",
        *alias_columns(
            _prediction_fields(spec, "simple_rule", spec.label, simple_rule(spec))
        ),
    )
    confusion_counts = (
        _compute_confusion_counts(unseen_df, training.encoding, fitted)
        .unionByName(_compute_training_confusion_counts(training, fitted))
        .unionByName(rule_df.groupBy(*rule_df.columns).agg(count("*").alias("n")))
    )
    return summary_metrics_from_counts(confusion_counts, list(_SCORE_KEYS))


def choose_estimator(metrics: Metrics, split: str = "test") -> str:
    """Return the best learned candidate if it beats both baselines on `split`, otherwise the majority baseline."""
    scores = {candidate: metrics[candidate][split] for candidate in CANDIDATES}
    best = max(
        ("logreg", "gbm"), key=lambda candidate: scores[candidate]["balanced_accuracy"]
    )
    beats_majority = (
        scores[best]["balanced_accuracy"]
        >= scores["majority"]["balanced_accuracy"] + MIN_GAIN
    )
    return (
        best
        if beats_majority
        and scores[best]["macro_f1"] > scores["simple_rule"]["macro_f1"]
        else "majority"
    )


@dataclass(frozen=True)
class CandidateComparison:
    """Metrics for all four candidates, and the selected classifier before calibration."""

    metrics: Metrics
    chosen: Classifier


def training_set(
    data: SplitFrame, spec: ModelSpec, encoding: Encoding | None = None
) -> EncodedTrainingSet:
    """Check for target leakage and encode the train split. A wider `encoding` of the same rows can be reused."""
    require_no_leakage(spec)
    train_df = data.part("train")
    return EncodedTrainingSet.of(
        train_df, spec, encoding or fit_encoding(train_df, spec)
    )


def compare_candidates(
    data: SplitFrame, training: EncodedTrainingSet, selection_split: str = "test"
) -> CandidateComparison:
    """Fit every learner on `training`, the `training_set` of `data`, and select among the learners and baselines."""
    fit_tasks = [partial(Classifier.fit, training, estimator) for estimator in LEARNERS]
    fitted = dict(zip(LEARNERS, run_in_parallel(data.rows.sparkSession, *fit_tasks)))
    metrics: dict[str, dict] = {candidate: {} for candidate in CANDIDATES}
    for row in _evaluate_candidates(data, training, fitted).collect():
        metrics[row.candidate][row.split_name] = {
            name: row[name] for name in ("split_rows", *SUMMARY_METRICS)
        }
    return CandidateComparison(
        metrics, fitted[choose_estimator(metrics, selection_split)]
    )


def model_summary(model: Classifier, data: SplitFrame) -> DataFrame:
    """Re-evaluate a fitted model and both baselines, and return the sign-off metrics as a single row."""
    spec = model.spec
    majority_label = majority_class(
        dict(data.part("train").groupBy(spec.label).count().collect())
    )
    baselines = {"majority": majority_label, "simple_rule": simple_rule(spec)}

    def get_metric(
        metric: str, candidate: str = "chosen", split: str = "test"
    ) -> Column:
        return F.max(
            when(
                (col("candidate") == candidate) & (col("split_name") == split),
                col(metric),
            )
        )

    summary_cols = {
        "chosen_estimator": model.estimator,
        **{
            f"{split}_accuracy": get_metric("accuracy", split=split) for split in SPLITS
        },
        "majority_accuracy": get_metric("accuracy", "majority"),
        "balanced_accuracy": get_metric("balanced_accuracy"),
        "majority_balanced_accuracy": get_metric("balanced_accuracy", "majority"),
        "macro_f1": get_metric("macro_f1"),
        "costly_class": spec.costly,
        "costly_recall": get_metric("costly_recall"),
        "simple_rule_costly_recall": get_metric("costly_recall", "simple_rule"),
        "beats_majority": get_metric("balanced_accuracy")
        >= get_metric("balanced_accuracy", "majority") + MIN_GAIN,
    }
    metrics_df = _evaluate_classifiers(
        data.rows, model.encoding, {"chosen": model}, **baselines
    )
    return metrics_df.groupBy("model").agg(*alias_columns(summary_cols))


def ablation_variants() -> dict[str, ModelSpec]:
    """Build claim model variants: the clean spec, one per added leakage column, and one per removed feature group.

    The leakage variants come first because they take longest to fit: they keep improving for hundreds of trees.
    """
    spec = CLAIM_OUTCOME
    variants = {
        name: replace(
            spec,
            numeric=tuple(field for field in spec.numeric if field not in removed),
            categorical=tuple(
                field for field in spec.categorical if field not in removed
            ),
        )
        for name, removed in _REMOVED_INPUTS.items()
    }
    return {
        f"leak_{leak}": replace(spec, numeric=(*spec.numeric, leak))
        for leak in TARGET_LEAKAGE_COLUMNS
    } | variants


def run_ablation(data: SplitFrame) -> DataFrame:
    """Fit boosted trees for each variant and return test metrics. `data` must include `TARGET_LEAKAGE_COLUMNS`.

    The leakage variants show how target leakage affects the metrics. No variant is ever saved.
    """
    variants = ablation_variants()
    full_spec = replace(
        CLAIM_OUTCOME, numeric=CLAIM_OUTCOME.numeric + TARGET_LEAKAGE_COLUMNS
    )
    with staged(data.part("train"), "ablation") as train_df:
        training = EncodedTrainingSet.of(
            train_df, full_spec, fit_encoding(train_df, full_spec)
        )
    fitted = [
        Classifier(spec, training.restricted_to(spec).encoding, "gbm", scores)
        for spec, scores in zip(
            variants.values(), fit_tree_variants(training, list(variants.values()))
        )
    ]
    variant = col("candidate")
    return _evaluate_classifiers(
        data.part("test"), training.encoding, dict(zip(variants, fitted))
    ).select(
        variant.alias("variant_name"),
        variant.startswith("leak_").alias("is_leak"),
        lookup(
            variant, {name: len(spec.inputs) for name, spec in variants.items()}
        ).alias("n_features"),
        col("split_rows").alias("test_rows"),
        *SUMMARY_METRICS,
    )
