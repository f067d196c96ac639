"""Storage for the feature frame and saved models shared by the model queries."""

from __future__ import annotations

import hashlib
import threading
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from careledger.domain import CLAIM_OUTCOME, MODELS, ModelSpec
from careledger.models.classifier import Classifier
from careledger.models.encoding import Encoding, fit_encoding
from careledger.models.store import Deployment, ModelStore, SavedModel
from careledger.operators.requests import reconstruct_requests
from careledger.operators.spine import get_claim_outcomes
from careledger.operators.splits import SplitFrame
from careledger.plans.feature_store import publish_feature_frame, read_feature_frame
from careledger.plans.scoring import ScoringStore, score_requests
from careledger.plans.serving_config import publish_serving_config
from careledger.plans.training import TrainingRun, train_and_save
from careledger.queries.inputs import read_log, read_repartitioned_spine
from careledger.runtime import run_in_parallel, new_scratch_path, get_checkpoint_dir
from careledger.sources import files
from careledger.sources.tables import (
    Records,
    read_known_values,
    read_records,
    read_table,
    table_path,
)

_locks: dict[str, threading.RLock] = {}


class Workspace:
    """This application's stored feature frame and models for one data directory.

    Each step reads the previous step's artifacts: training reads the feature frame, and evaluation and scoring read
    the saved models. Missing artifacts are built on demand. Rewriting a record table starts a new, empty workspace.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        fingerprint = "\n".join(
            files.fingerprint(spark, table_path(data_dir, table))
            for table in Records._fields
        )
        self._spark, self._data_dir = spark, data_dir
        self._root = f"{get_checkpoint_dir(spark)}/workspace-{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}"
        self.store = ModelStore(spark, f"{self._root}/models")

    def _lock(self, artifact: str) -> threading.RLock:
        """Return the lock that serializes writes to an artifact, since queries may run in multiple threads."""
        return _locks.setdefault(f"{self._root}/{artifact}", threading.RLock())

    def publish_features(self) -> DataFrame:
        with self._lock("features"):
            return publish_feature_frame(
                read_repartitioned_spine(self._spark, self._data_dir),
                f"{self._root}/features",
            )

    @cached_property
    def data(self) -> SplitFrame:
        with self._lock("features"):
            try:
                features = read_feature_frame(self._spark, f"{self._root}/features")
            except FileNotFoundError:
                features = self.publish_features()
        return SplitFrame.of(features)

    def data_with_results(self) -> SplitFrame:
        """Join the feature frame to claim approvals and leakage for model evaluation."""
        return self.data.joined(
            get_claim_outcomes(read_table(self._spark, self._data_dir, "billing"))
        )

    def train(self, spec: ModelSpec, encoding: Encoding | None = None) -> TrainingRun:
        with self._lock(spec.key):
            return train_and_save(self.data, spec, self.store, encoding=encoding)

    def saved(self, spec: ModelSpec, encoding: Encoding | None = None) -> SavedModel:
        with self._lock(spec.key):
            return (
                self.store.latest(spec.key)
                if self.store.has_model(spec.key)
                else self.train(spec, encoding).saved
            )

    def all_saved(self) -> list[SavedModel]:
        """Load or train every model. Models trained together share the claim model's encoding, which has all inputs."""
        encoding = None
        if not any(map(self.store.has_model, MODELS)):
            encoding = fit_encoding(self.data.part("train"), CLAIM_OUTCOME)
        return run_in_parallel(
            self._spark,
            *[partial(self.saved, spec, encoding) for spec in MODELS.values()],
        )

    def models(self) -> list[Classifier]:
        return [saved_model.classifier for saved_model in self.all_saved()]

    def claim_model(self) -> Classifier:
        return self.saved(CLAIM_OUTCOME).classifier

    def publish_config(self) -> None:
        with self._lock("config"):
            self.all_saved()
            publish_serving_config(
                self.store,
                self.data_with_results,
                read_known_values(self._spark, self._data_dir),
            )

    def rescore_log(self) -> ScoringStore:
        """Rescore the logged requests with history lookups and write the results to a new scoring store."""
        requests = reconstruct_requests(read_log(self._spark, self._data_dir))
        output_dir = new_scratch_path(self._spark, "scoring")
        run = score_requests(
            requests,
            self.deployment(),
            output_dir,
            read_records(self._spark, self._data_dir),
        )
        if run.log_error:
            raise run.log_error
        return ScoringStore(self._spark, output_dir)

    def deployment(self) -> Deployment:
        """Return the current deployment, first publishing the serving config if it is missing or stale."""
        expected = (self.all_saved(), read_known_values(self._spark, self._data_dir))
        with self._lock("config"):
            current = self.store.deployment() if self.store.has_config() else None
            if (
                current
                and (list(current.models.values()), current.known_values) == expected
            ):
                return current
            self.publish_config()
            return self.store.deployment()
