"""Merge-on-read streaming sinks that expose one row per key."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from careledger.runtime import checkpoint
from careledger.sources.batch_table import BatchTable
from careledger.streaming.runner import Schedule

Merge = Callable[[DataFrame], DataFrame]


def latest_by(*keys: str) -> Merge:
    """Return an upsert merge function that keeps the row from the latest batch for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(
            *[max_by(name, "batch_id").alias(name) for name in value_columns]
        )

    return merge


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table where each batch appends only changed rows, which `merge` reconciles at read time.

    Write cost scales with the changes rather than the table size. Tiered compaction merges `fan_in` parts of one tier
    into one part of the next, so each row is rewritten once per tier and the tier count is logarithmic in the batch count.
    If `lookup_key` is set, parts are sorted by it to enable data skipping on key lookups.
    """

    name: str
    columns: str
    merge: Merge
    lookup_key: str | None = None
    fan_in: int = 8

    def stored(self, spark: SparkSession, output_dir: str) -> BatchTable:
        return BatchTable(
            spark,
            f"{output_dir}/{self.name}",
            self.name,
            f"{self.columns}, batch_id bigint",
        )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        table = self.stored(spark, output_dir)
        return self.merge(table.read()).select(*table.schema.names).drop("batch_id")

    def maintain(
        self,
        stream_df: DataFrame,
        output_dir: str,
        schedule: Schedule,
        compute_updates: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Write the stream's updates and return the merged table when the query terminates.

        For stateless streams, `compute_updates` derives the updates from a batch and the unmerged stored rows.
        """
        table = self.stored(stream_df.sparkSession, output_dir)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            updates_df = (
                compute_updates(batch_df, table.read()) if compute_updates else batch_df
            )
            if not self.add(table, updates_df, batch_id):
                # The batch was committed before a restart, but must still be executed to advance the streaming state.
                batch_df.write.format("noop").mode("append").save()

        schedule.run(
            stream_df, process_batch, f"{output_dir}/{self.name}/_stream", mode="update"
        )
        table.discard_retired()
        return self.read(stream_df.sparkSession, output_dir)

    def add(self, table: BatchTable, df: DataFrame, batch_id: int) -> bool:
        """Append a batch idempotently, compact any full tiers, and return whether the batch was new."""
        is_new = table.append(
            self._laid_out(df.withColumn("batch_id", lit(batch_id))),
            f"batch-{batch_id}",
            tier=0,
        )
        tier = 0
        while (
            len(parts := table.parts(lambda metadata: metadata["tier"] == tier))
            >= self.fan_in
        ):
            if tier == 0:
                # Parts superseded by the previous compaction are deleted only now, giving readers time to finish.
                table.discard_retired()
            tier += 1
            table.rewrite(
                parts,
                checkpoint(self._laid_out(self.merge(table.read(parts)))),
                tier=tier,
            )
        return is_new

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self.lookup_key) if self.lookup_key else df
