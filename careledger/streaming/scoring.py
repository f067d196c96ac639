"""Streaming inference for scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from careledger.models.store import Deployment
from careledger.plans.scoring import LogDetail, ScoringStore, predict_requests
from careledger.runtime import run_in_parallel
from careledger.streaming.runner import AVAILABLE_NOW, Schedule


def score_request_stream(
    requests_df: DataFrame,
    deployment: Deployment,
    output_dir: str,
    schedule: Schedule = AVAILABLE_NOW,
    log_detail: LogDetail = LogDetail.FULL,
) -> DataFrame:
    """Run the batch scorer on each micro-batch with a fixed deployment and return the prediction log.

    Requests are deduplicated against the log itself, so redeliveries are dropped however late they arrive.
    """
    spark = requests_df.sparkSession
    store = ScoringStore(spark, output_dir, log_detail)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        results = predict_requests(batch_df, deployment)
        batch_name = f"batch-{batch_id}"
        run_in_parallel(
            spark,
            lambda: store.add_refusals(results, batch_name),
            lambda: store.add_predictions(results, deployment, batch_name),
        )

    schedule.run(requests_df, process_batch, f"{output_dir}/_stream")
    return store.log.read()
