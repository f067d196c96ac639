"""File stream sources and streaming query execution with retries."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from careledger.runtime import new_scratch_path
from careledger.sources import files
from careledger.sources.batch_table import BatchTable
from careledger.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    files_per_batch: int = 1000,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory using the table's declared schema.

    The directory may also be a batch table, such as the prediction log. In that case the stream contains exactly
    the committed rows, and the parts it started from are recorded under the job's `output_dir`.
    """
    batch_table = BatchTable(spark, source_dir, table)
    reader = spark.readStream.options(maxFilesPerTrigger=files_per_batch)
    if not batch_table.exists():
        return reader.schema(batch_table.schema).parquet(source_dir)
    if output_dir is None:
        raise ValueError(
            f"following the batch table {source_dir} needs an output_dir of the job's own"
        )
    return batch_table.follow(reader, f"{output_dir}/_started_from/{table}")


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    arrival_col: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a stored table as multiple micro-batches to backfill a streaming job.

    A table with enough files is read in place. Otherwise it is first range-partitioned by `arrival_col`.
    """
    df = read_table(spark, data_dir, table)
    source_dir = table_path(data_dir, table)
    file_count = len(df.inputFiles())
    if file_count < num_batches:
        source_dir = new_scratch_path(spark, "arrivals")
        num_partitions = num_batches * max(df.rdd.getNumPartitions(), 2)
        # Use the file row index as a tiebreaker to spread exact duplicates across partitions.
        indexed_df = df.select("*", "_metadata.row_index")
        indexed_df.repartitionByRange(num_partitions, arrival_col, "row_index").drop(
            "row_index"
        ).write.parquet(source_dir)
        file_count = len(files.list_dir(spark, source_dir))
    return read_file_stream(
        spark, source_dir, table, math.ceil(file_count / num_batches)
    )


@dataclass(frozen=True)
class Schedule:
    """Trigger and retry settings: process the available files and stop, or run indefinitely at `interval`.

    After a failure, the query restarts from its checkpoint and replays the failed batch. An `availableNow`
    query raises after `attempts` failures; a query with an interval retries indefinitely.
    """

    interval: str | None = None
    attempts: int = 3
    pause_seconds: float = 5.0

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        checkpoint_dir: str,
        mode: str = "append",
    ) -> None:
        """Run the query until it terminates. `process_batch` must be idempotent because batches may be replayed."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(mode)
            .trigger(**trigger)
        )
        failures = 0
        while True:
            try:
                writer.option(
                    "checkpointLocation", checkpoint_dir
                ).start().awaitTermination()
                return
            except StreamingQueryException as error:
                failures += 1
                if not self.interval and failures >= self.attempts:
                    raise
                logger.error("a batch failed and will be tried again: %s", error)
                time.sleep(self.pause_seconds)


AVAILABLE_NOW = Schedule()
