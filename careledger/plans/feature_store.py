"""Read and write the feature frame used for training and evaluation."""

from __future__ import annotations

import yaml
from pyspark.sql import DataFrame, SparkSession

from careledger.catalogue import catalogue_document, require_no_leakage
from careledger.domain import MODELS
from careledger.operators.features import feature_frame, feature_sources
from careledger.runtime import staged
from careledger.sources import files
from careledger.sources.releases import ReleaseStore
from careledger.sources.tables import table_path, write_table


def write_feature_frame(staged_spine: DataFrame, release_dir: str) -> DataFrame:
    """Write the feature frame and its catalogue. Data is sorted by date to enable file skipping when reading a split."""
    require_no_leakage(*MODELS.values())
    catalogue_yaml = yaml.safe_dump(catalogue_document(), sort_keys=False)
    files.write_text(
        staged_spine.sparkSession,
        f"{release_dir}/feature_catalogue.yaml",
        catalogue_yaml,
    )
    return write_table(
        feature_frame(staged_spine, by_date=True), release_dir, "feature_frame"
    )


def publish_feature_frame(spine: DataFrame, features_dir: str) -> DataFrame:
    """Publish the feature frame as the next release of `features_dir`, and return it as read from storage."""
    release_store = ReleaseStore(spine.sparkSession, features_dir)
    with staged(
        feature_sources(spine), "feature-sources"
    ) as sources_df, release_store.publish() as release_dir:
        return write_feature_frame(sources_df, release_dir)


def read_feature_frame(spark: SparkSession, features_dir: str) -> DataFrame:
    return spark.read.parquet(
        table_path(ReleaseStore(spark, features_dir).current(), "feature_frame")
    )
