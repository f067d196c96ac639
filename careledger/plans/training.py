"""End-to-end model training: compare candidates, then select, calibrate, save and verify a model."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error, struct, when

from careledger.catalogue import FEATURE_SPEC_VERSION
from careledger.domain import ModelSpec
from careledger.models.classifier import Classifier, probability_columns
from careledger.models.encoding import (
    Encoding,
    build_encoding,
    compute_input_statistics,
)
from careledger.models.selection import (
    CandidateComparison,
    compare_candidates,
    training_set,
)
from careledger.models.store import ModelStore, SavedModel
from careledger.operators.splits import SplitFrame
from careledger.runtime import checkpoint
from careledger.sources import files
from careledger.sources.releases import ReleaseStore
from careledger.sources.tables import write_table


@dataclass(frozen=True)
class TrainingRun:
    """The fitted model, its copy reloaded from the store, and its test predictions."""

    fitted: Classifier
    saved: SavedModel
    test_predictions: DataFrame


def _build_manifest(
    data: SplitFrame,
    comparison: CandidateComparison,
    select_on: str,
    is_candidate: bool,
) -> dict:
    spec = comparison.chosen.spec
    return {
        "model": spec.key,
        "feature_spec_version": FEATURE_SPEC_VERSION,
        "spark_version": data.rows.sparkSession.version,
        "trained_at": datetime.now(UTC).isoformat(timespec="seconds"),
        "is_candidate": is_candidate,
        "target": spec.target,
        "classes": spec.classes,
        "numeric_inputs": spec.numeric,
        "categorical_inputs": spec.categorical,
        "data_window": data.window(),
        "split_months": asdict(data.months),
        "splits": data.extents,
        "candidate_metrics": comparison.metrics,
        "selected_on": select_on,
        "chosen_estimator": comparison.chosen.estimator,
        "calibration_method": "sigmoid",
    }


def _verified_predictions(
    fitted_model: Classifier, reloaded_model: Classifier, test_df: DataFrame
) -> DataFrame:
    """Return the reloaded model's predictions. Evaluating them raises if any differs from the fitted model's."""
    prediction = struct("predicted_class", "probabilities")
    comparison_df = reloaded_model.outcomes(
        fitted_model.predict(test_df).withColumn("expected", prediction)
    )
    mismatch = raise_error("the saved model predicts differently from the fitted one")
    return comparison_df.select(
        "visit_id",
        "visit_date",
        "actual_class",
        when(prediction == col("expected"), col("predicted_class"))
        .otherwise(mismatch)
        .alias("predicted_class"),
        *probability_columns(reloaded_model.spec),
        (col("actual_class") == col("predicted_class")).alias("is_correct"),
        lit(reloaded_model.estimator).alias("chosen_estimator"),
    )


def train_and_save(
    data: SplitFrame,
    spec: ModelSpec,
    store: ModelStore,
    select_on: str = "test",
    is_candidate: bool = False,
    encoding: Encoding | None = None,
) -> TrainingRun:
    """Fit on the train split, select a model on `select_on`, calibrate on the validation split, and save a version.

    If no trained model beats the baselines, the majority-class model is saved and serves as a base-rate monitor.
    An `encoding` fitted on the same train split can be reused, even if it covers additional features.
    """
    comparison = compare_candidates(data, training_set(data, spec, encoding), select_on)
    fitted_model = comparison.chosen.calibrate(data.part("val"))
    with store.saving(
        fitted_model, _build_manifest(data, comparison, select_on, is_candidate)
    ) as saved_model:
        predictions = _verified_predictions(
            fitted_model, saved_model.classifier, data.part("test")
        )
        return TrainingRun(
            fitted_model,
            saved_model,
            write_table(predictions, saved_model.folder, "test_predictions"),
        )


def publish_encoding(data: SplitFrame, spec: ModelSpec, output_dir: str) -> DataFrame:
    """Publish the encoding fitted on the train split, and the validation and test splits encoded by its reloaded copy.

    Returns the input statistics used to build the encoding.
    """
    spark = data.rows.sparkSession
    statistics = checkpoint(compute_input_statistics(data.part("train"), spec))
    with ReleaseStore(spark, output_dir).publish() as release_dir:
        fitted_encoding = build_encoding(statistics, spec).copied_to(spark, release_dir)
        files.write_json(spark, f"{release_dir}/encoding.json", asdict(fitted_encoding))
        saved_encoding = Encoding.from_document(
            files.read_json(spark, f"{release_dir}/encoding.json")
        )
        encoded_df = saved_encoding.with_features(data.part("val", "test")).select(
            "visit_id", "split_name", "features"
        )
        write_table(encoded_df, release_dir, "encoded_inputs")
    return statistics
