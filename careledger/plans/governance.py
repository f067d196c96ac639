"""Governance jobs: manual overrides, the claim review queue, and prediction log retention."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from careledger.domain import MODELS
from careledger.functions import utc
from careledger.functions.exact import sum_where
from careledger.functions.lists import any_of
from careledger.operators.log_windows import get_max_timestamp
from careledger.operators.review_queue import build_review_queue
from careledger.runtime import checkpoint
from careledger.sources.batch_table import (
    BatchTable,
    ImmutableTableError,
    compute_digest,
    row_checksum,
)
from careledger.sources.releases import ReleaseStore
from careledger.sources.schemas import PREDICTION_OVERRIDE
from careledger.sources.tables import write_table

RETENTION_MONTHS = 24


class OverrideStore:
    """Append-only store of manual overrides. Corrections are new rows; existing rows are never updated or deleted."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = BatchTable(spark, folder, "prediction_override")

    def append(self, overrides: DataFrame) -> int:
        """Append rows that are not already stored and return their count. Any invalid row fails the whole batch."""
        columns = PREDICTION_OVERRIDE.names
        existing_df = self.table.read().select("id", struct(*columns).alias("stored"))
        incoming_df = checkpoint(
            overrides.select(*columns).distinct().join(existing_df, "id", "left")
        )
        is_new = isnull("stored")
        invalid_count, modified_count, duplicate_id_count, new_count, checksum = (
            incoming_df.agg(
                count_if(any_of(map(isnull, columns)) | ~col("model").isin(*MODELS)),
                count_if(struct(*columns) != col("stored")),
                count("id") - count_distinct("id"),
                count_if(is_new),
                sum_where(is_new, row_checksum(columns)),
            ).first()
        )
        if invalid_count or duplicate_id_count:
            raise ValueError(
                f"{invalid_count} overrides lack a field or name no model, and {duplicate_id_count} share an id"
            )
        if modified_count:
            raise ImmutableTableError(
                f"{modified_count} overrides would change a stored row; record corrections as new rows"
            )
        if new_count:
            self.table.append(
                incoming_df.filter(is_new),
                uuid.uuid4().hex,
                row_count=new_count,
                checksum=int(checksum),
            )
        return new_count

    def verify(self) -> None:
        """Raise if the row count or checksum differs from the commit log, which also detects external changes."""
        commits = self.table.commits()
        expected_digest = tuple(
            sum(commit[name] for commit in commits)
            for name in ("row_count", "checksum")
        )
        if compute_digest(self.table.read()) != expected_digest:
            raise ImmutableTableError(
                "the stored overrides no longer match what was appended"
            )


def publish_review_queue(
    log_df: DataFrame, overrides: DataFrame, billing: DataFrame, output_dir: str
) -> DataFrame:
    """Publish the review queue as the next release of `output_dir`, and return it as read from storage."""
    with ReleaseStore(log_df.sparkSession, output_dir).publish() as release_dir:
        return write_table(
            build_review_queue(log_df, overrides, billing), release_dir, "review_queue"
        )


def apply_log_retention(
    log_table: BatchTable, retention_months: int = RETENTION_MONTHS
) -> list[str]:
    """Delete rows that are more than `retention_months` older than the log's latest row.

    Only parts containing expired rows are rewritten, and they are replaced atomically. Returns the directories of
    expired parts written by an earlier run, which are left for storage lifecycle rules to delete.
    """
    log_table.require_mutable()
    is_expired = col("ts") < utc.add_utc_months(
        get_max_timestamp(log_table.read()), -retention_months
    )
    if affected_parts := log_table.parts_where(is_expired):
        log_table.rewrite(
            affected_parts,
            log_table.read(affected_parts).filter(~is_expired),
            split_by=utc.utc_month("ts"),
        )
    return log_table.discard_retired()


def retention_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Report log row counts per model and month, before and after applying retention."""
    combined_df = before_df.select("model", "ts", lit(False).alias("kept")).union(
        after_df.select("model", "ts", lit(True))
    )
    rows_before = count_if(~col("kept"))
    rows_kept = count_if("kept")
    return combined_df.groupBy("model", utc.utc_month("ts").alias("log_month")).agg(
        rows_before.alias("rows_before"),
        rows_kept.alias("rows_kept"),
        (rows_before - rows_kept).alias("rows_deleted"),
        F.min(when(col("kept"), col("ts"))).alias("oldest_kept_ts"),
    )
