"""Publish feature attributions that explain the claim model's scores to the users who act on them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from careledger.models.classifier import Classifier
from careledger.models.explanations import attributions, ranked_inputs
from careledger.operators.splits import SplitFrame
from careledger.sources.csv_files import export_csv
from careledger.sources.releases import ReleaseStore
from careledger.sources.tables import write_table


def publish_attributions(
    model: Classifier, data: SplitFrame, output_dir: str
) -> DataFrame:
    """Write Shapley values for all test visits, with the train split as background, and export the feature ranking."""
    with ReleaseStore(data.rows.sparkSession, output_dir).publish() as release_dir:
        attributions_df = write_table(
            attributions(model, data.part("test"), data.part("train")),
            release_dir,
            "attributions",
        )
        export_csv(ranked_inputs(attributions_df), release_dir, "ranked_inputs")
    return attributions_df
