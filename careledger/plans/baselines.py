"""Drift baselines for serving traffic, built from the test split: the latest data a model was evaluated on.

The train split is unsuitable because its calendar features differ from those of any later traffic.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from careledger.domain import CLAIM_OUTCOME, MODELS
from careledger.models.store import SavedModel
from careledger.operators.economics import (
    with_business_impact,
    roll_up_review_sums,
    aggregate_review_sums,
)
from careledger.operators.features import feature_frame, feature_sources
from careledger.operators.input_drift import PsiReference
from careledger.operators.outcomes import OUTCOME_COLUMNS
from careledger.operators.output_drift import Benchmark
from careledger.operators.spine import build_spine, get_claim_outcomes
from careledger.operators.splits import SplitFrame, TimeSplit
from careledger.runtime import checkpoint, run_in_parallel, create_literal_df, staged
from careledger.sources import files
from careledger.sources.releases import ReleaseStore
from careledger.sources.tables import Records, table_path, write_table


@dataclass(frozen=True)
class InputProfile:
    """The row count, date range and model input distributions of a test split."""

    rows: int
    start: str
    end: str
    stability: PsiReference

    @classmethod
    def of(cls, test: DataFrame) -> InputProfile:
        summary_df = test.agg(count("*"), F.min("visit_date"), F.max("visit_date"))
        build_reference = partial(PsiReference.of, test)
        (row_count, start, end), psi_reference = run_in_parallel(
            test.sparkSession, summary_df.first, build_reference
        )
        return cls(row_count, str(start), str(end), psi_reference)

    @property
    def label(self) -> str:
        return f"test {self.start}..{self.end}"

    def write(self, folder: str) -> None:
        metadata = {
            "rows": self.rows,
            "start": self.start,
            "end": self.end,
            "cuts": self.stability.cuts,
        }
        counts_df = write_table(self.stability.counts, folder, "bucket_counts")
        files.write_json(counts_df.sparkSession, f"{folder}/inputs.json", metadata)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> InputProfile:
        metadata = files.read_json(spark, f"{folder}/inputs.json")
        psi_reference = PsiReference(
            metadata.pop("cuts"),
            spark.read.parquet(table_path(folder, "bucket_counts")),
        )
        return cls(**metadata, stability=psi_reference)


@dataclass(frozen=True)
class Baseline:
    """The model `inputs` of the stored records' test split, and the `outcomes` of all visits."""

    inputs: DataFrame
    outcomes: DataFrame
    profile_dir: str | None = None

    @classmethod
    def of(cls, records: Records) -> Baseline:
        """Build the baseline inputs and outcomes from the record tables, joining them only once."""
        with staged(
            feature_sources(build_spine(*records), "leakage_amount"), "feature-sources"
        ) as staged_df:
            test_df = feature_frame(staged_df, TimeSplit.of(staged_df).test_start)
            baseline_dfs = (
                test_df.select("visit_id", "visit_date", *CLAIM_OUTCOME.inputs),
                staged_df.select(*OUTCOME_COLUMNS),
            )
            return cls(
                *run_in_parallel(
                    staged_df.sparkSession,
                    *[partial(checkpoint, df) for df in baseline_dfs],
                )
            )

    @classmethod
    def from_features(
        cls, features_df: DataFrame, billing: DataFrame, profile_dir: str
    ) -> Baseline:
        """Build the baseline from a materialized feature frame, which is far cheaper for frequent monitoring runs.

        `profile_dir` caches the input profile between runs, so it must be specific to this feature frame.
        """
        targets = {spec.target: col(spec.label) for spec in MODELS.values()}
        outcomes_df = (
            features_df.withColumns(targets)
            .join(get_claim_outcomes(billing), "visit_id")
            .select(*OUTCOME_COLUMNS)
        )
        return cls(SplitFrame.of(features_df).part("test"), outcomes_df, profile_dir)

    def profile(self) -> InputProfile:
        if self.profile_dir is None:
            return InputProfile.of(self.inputs)
        profile_store = ReleaseStore(self.inputs.sparkSession, self.profile_dir)
        if not profile_store.count():
            with profile_store.publish() as release_dir:
                InputProfile.of(self.inputs).write(release_dir)
        return InputProfile.read(self.inputs.sparkSession, profile_store.current())


@dataclass(frozen=True)
class VersionBaseline:
    """The input profile, prediction counts and performance of a saved claim model version on its own test split.

    It is stored with the version, so promoting or rolling back a version also switches the baseline.
    """

    inputs: InputProfile
    threshold: float
    predicted: dict[str, int]
    benchmark: Benchmark

    @staticmethod
    def record(saved: SavedModel, data: SplitFrame, threshold: float) -> None:
        """Compute and save a version's baseline. `data` is its training dataset and must include `leakage_amount`."""
        spark = data.rows.sparkSession
        test_df = data.part("test")

        def compute_metrics() -> tuple[Row, list[Row]]:
            sums_df = checkpoint(
                aggregate_review_sums(
                    saved.classifier.outcomes(test_df), ["predicted_class"], threshold
                )
            )
            impact_df = with_business_impact(roll_up_review_sums(sums_df, [])).select(
                "recall_rate", "net_per_month"
            )
            return (
                impact_df.first(),
                sums_df.select("predicted_class", "claims").collect(),
            )

        input_profile, (benchmark, counts) = run_in_parallel(
            spark, partial(InputProfile.of, test_df), compute_metrics
        )
        prediction_counts = dict.fromkeys(CLAIM_OUTCOME.classes, 0) | dict(counts)
        with ReleaseStore(spark, f"{saved.folder}/baseline").publish() as release_dir:
            input_profile.write(release_dir)
            results = {
                "threshold": threshold,
                "predicted": prediction_counts,
                "benchmark": Benchmark(*benchmark)._asdict(),
            }
            files.write_json(spark, f"{release_dir}/results.json", results)

    @classmethod
    def of(cls, spark: SparkSession, saved: SavedModel) -> VersionBaseline:
        release_dir = ReleaseStore(spark, f"{saved.folder}/baseline").current()
        results = files.read_json(spark, f"{release_dir}/results.json")
        benchmark = Benchmark(**results.pop("benchmark"))
        return cls(
            InputProfile.read(spark, release_dir), **results, benchmark=benchmark
        )

    def label_counts(self, spark: SparkSession) -> DataFrame:
        counts = [(CLAIM_OUTCOME.key, *entry) for entry in self.predicted.items()]
        return create_literal_df(
            spark, counts, "model string, predicted_class string, n bigint"
        )
