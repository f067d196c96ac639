"""Saved models and the scoring configuration that specifies which versions are deployed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from careledger.catalogue import require_no_leakage
from careledger.domain import CLAIM_OUTCOME, KnownValues
from careledger.models.classifier import Classifier
from careledger.operators.splits import SplitMonths
from careledger.sources import files
from careledger.sources.releases import ReleaseStore


@dataclass(frozen=True)
class SavedModel:
    classifier: Classifier
    manifest: dict
    folder: str

    @property
    def version(self) -> str:
        return self.manifest["model_version"]

    @property
    def split_months(self) -> SplitMonths:
        """The time split used in training. Any evaluation of the model must use the same split."""
        return SplitMonths(**self.manifest["split_months"])


@dataclass(frozen=True)
class Deployment:
    """A scoring configuration and the models it references."""

    config: dict
    models: dict[str, SavedModel]

    @property
    def threshold(self) -> float:
        return self.config["models"][CLAIM_OUTCOME.key]["operating_threshold"]

    @property
    def known_values(self) -> KnownValues:
        return self.config["known_values"]


class ModelStore:
    """A file-based registry of every version of each model and of the scoring configuration.

    Saving a model does not deploy it. Models are deployed only through a configuration, which pins their versions
    so that the model and threshold are always rolled out and rolled back together.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._configs = ReleaseStore(spark, f"{root}/serving")

    def _versions(self, key: str) -> ReleaseStore:
        return ReleaseStore(self.spark, f"{self.root}/model_{key}")

    def _read(self, folder: str) -> SavedModel:
        classifier = Classifier.from_document(
            files.read_json(self.spark, f"{folder}/model.json")
        )
        classifier = replace(classifier, encoding=classifier.encoding.kept_in(folder))
        require_no_leakage(classifier.spec)
        return SavedModel(
            classifier, files.read_json(self.spark, f"{folder}/manifest.json"), folder
        )

    @contextmanager
    def saving(self, classifier: Classifier, manifest: dict) -> Iterator[SavedModel]:
        """Write the next version and yield the reloaded model. The version is committed only if the block succeeds."""
        require_no_leakage(classifier.spec)
        versions = self._versions(classifier.spec.key)
        with versions.publish() as folder:
            classifier_copy = replace(
                classifier, encoding=classifier.encoding.copied_to(self.spark, folder)
            )
            files.write_json(
                self.spark, f"{folder}/model.json", classifier_copy.to_document()
            )
            versioned_manifest = manifest | {
                "model_version": f"{versions.count() + 1}.0.0"
            }
            files.write_json(self.spark, f"{folder}/manifest.json", versioned_manifest)
            yield self._read(folder)

    def has_model(self, key: str) -> bool:
        return self._versions(key).count() > 0

    def load(self, key: str, version: str) -> SavedModel:
        return self._read(self._versions(key).folder(int(version.partition(".")[0])))

    def latest(self, key: str) -> SavedModel:
        """Load the latest version, skipping retraining candidates that are not deployed."""
        versions = self._versions(key)
        deployed_version = (
            self.config()["models"].get(key, {}).get("model_version")
            if self.has_config()
            else None
        )
        for release_number in range(versions.count(), 0, -1):
            saved_model = self._read(versions.folder(release_number))
            if (
                saved_model.version == deployed_version
                or not saved_model.manifest["is_candidate"]
            ):
                return saved_model
        raise FileNotFoundError(f"no model {key} has been saved under {self.root}")

    def has_config(self) -> bool:
        return self._configs.count() > 0

    def config(self, release_number: int | None = None) -> dict:
        """Load the active configuration, or the one with the given release number."""
        folder = (
            self._configs.current()
            if release_number is None
            else self._configs.folder(release_number)
        )
        return files.read_json(self.spark, f"{folder}/config.json")

    def activate(self, config: dict) -> None:
        self._publish(config | {"replaces": self._configs.count() or None})

    def restore_previous(self) -> None:
        """Roll back to the configuration that the active one replaced. Repeated calls roll back further."""
        previous_release = self.config()["replaces"]
        if previous_release is None:
            raise LookupError("there is no earlier scoring configuration to go back to")
        self._publish(self.config(previous_release))

    def _publish(self, config: dict) -> None:
        with self._configs.publish() as folder:
            files.write_json(self.spark, f"{folder}/config.json", config)

    def deployment(self) -> Deployment:
        config = self.config()
        models = {
            key: self.load(key, entry["model_version"])
            for key, entry in config["models"].items()
        }
        return Deployment(config, models)
