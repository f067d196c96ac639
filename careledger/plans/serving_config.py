"""Publish the serving config: active model versions, review threshold and known categorical values."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from careledger.catalogue import FEATURE_SPEC_VERSION
from careledger.domain import (
    CLAIM_OUTCOME,
    DEFAULT_THRESHOLD,
    MODELS,
    VISIT_RISK,
    KnownValues,
)
from careledger.functions.lists import explode_rows
from careledger.models.store import ModelStore, SavedModel
from careledger.operators.splits import SplitFrame
from careledger.plans.baselines import VersionBaseline
from careledger.plans.evaluation import derive_threshold_pct
from careledger.runtime import staged

SERVING_VERSION = "1.0.0"

_MANIFEST_KEYS = (
    "model_version",
    "feature_spec_version",
    "target",
    "classes",
    "numeric_inputs",
    "categorical_inputs",
    "chosen_estimator",
    "calibration_method",
    "data_window",
)

logger = logging.getLogger(__name__)


def build_model_entry(
    saved_model: SavedModel, threshold: float | None = None, source: str = "rederived"
) -> dict:
    """Build a model's serving config entry. Only the claim model has a threshold."""
    classifier = saved_model.classifier
    entry = {key: saved_model.manifest[key] for key in _MANIFEST_KEYS}
    entry["monitor_only"] = (
        classifier.spec.key == VISIT_RISK.key and classifier.estimator == "majority"
    )
    if threshold is not None:
        version = (
            saved_model.version
            if source == "rederived"
            else f"{saved_model.version}+{source}"
        )
        entry |= {
            "operating_threshold": threshold,
            "threshold_source": source,
            "threshold_version": version,
        }
    return entry


def prepare_for_serving(claim_model: SavedModel, data: SplitFrame) -> float:
    """Save the monitoring baseline for a model version and return its review threshold.

    `data` is the dataset the version was trained from, plus `leakage_amount`. That column usually comes from a join,
    so the validation and test splits are materialized once and reused across passes.
    """
    model = claim_model.classifier
    required_cols = (
        "visit_id",
        "visit_date",
        "split_name",
        "leakage_amount",
        model.spec.label,
        *model.spec.inputs,
    )
    with staged(
        data.part("val", "test").select(*required_cols), "judged-splits"
    ) as holdout_df:
        holdout_data = replace(data, rows=holdout_df)
        threshold = derive_threshold_pct(model, holdout_data) / 100
        VersionBaseline.record(claim_model, holdout_data, threshold)
    return threshold


def build_serving_config(entries: dict[str, dict], known: KnownValues) -> dict:
    return {
        "serving_version": SERVING_VERSION,
        "feature_spec_version": FEATURE_SPEC_VERSION,
        "published_at": datetime.now(UTC).isoformat(timespec="seconds"),
        "known_values": known,
        "models": entries,
    }


def publish_serving_config(
    store: ModelStore, read_data: Callable[[], SplitFrame], known: KnownValues
) -> None:
    """Deploy the latest saved models, recomputing the threshold from validation data.

    `read_data` must return a dataset that includes `leakage_amount`. If its tables cannot be read, the default
    threshold is published and marked as a fallback; any other error fails the job.
    """
    saved_models = {key: store.latest(key) for key in MODELS}
    claim_model = saved_models[CLAIM_OUTCOME.key]
    try:
        data = read_data()
    except (AnalysisException, FileNotFoundError) as error:
        logger.warning(
            "validation data cannot be read, so the threshold stays %s: %s",
            DEFAULT_THRESHOLD,
            error,
        )
        claim_entry = build_model_entry(claim_model, DEFAULT_THRESHOLD, "fallback")
    else:
        claim_entry = build_model_entry(
            claim_model, prepare_for_serving(claim_model, data)
        )
    entries = {key: build_model_entry(model) for key, model in saved_models.items()} | {
        CLAIM_OUTCOME.key: claim_entry
    }
    store.activate(build_serving_config(entries, known))


def set_threshold(store: ModelStore, threshold: float) -> None:
    """Update only the review threshold, for example to catch more rejections until a retrained model is ready."""
    if not 0 < threshold < 1:
        raise ValueError("the threshold is a probability between 0 and 1")
    current = store.deployment()
    entry = build_model_entry(current.models[CLAIM_OUTCOME.key], threshold, "manual")
    store.activate(
        build_serving_config(
            current.config["models"] | {CLAIM_OUTCOME.key: entry}, current.known_values
        )
    )


def config_summary(spark: SparkSession, config: dict) -> DataFrame:
    """Return one summary row per model in the serving config."""
    rows = (
        {
            "model": key,
            "target_name": entry["target"],
            "classes": ",".join(entry["classes"]),
            "numeric_inputs": ",".join(sorted(entry["numeric_inputs"])),
            "categorical_inputs": ",".join(sorted(entry["categorical_inputs"])),
            "chosen_estimator": entry["chosen_estimator"],
            "monitor_only": entry["monitor_only"],
            "calibration_method": entry["calibration_method"],
            "operating_threshold": entry.get("operating_threshold"),
            "threshold_source": entry.get("threshold_source"),
            "window_start": lit(entry["data_window"]["start"]).cast("date"),
            "window_end": lit(entry["data_window"]["end"]).cast("date"),
            "window_rows": lit(entry["data_window"]["rows"]).cast("bigint"),
        }
        for key, entry in config["models"].items()
    )
    return spark.range(1).select(explode_rows(rows))
