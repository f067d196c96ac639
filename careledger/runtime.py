"""Spark runtime utilities: session setup, shared scratch storage, bounded collects and concurrent jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from careledger.sources.files import ManagedDirectories

MAX_BROADCAST_BYTES = 64 * 2**20

# In bytes. The JVM never JIT-compiles larger methods, and interpreting them is slower than skipping whole-stage codegen.
_HUGE_METHOD_LIMIT = 8000
_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_checkpoint_dir_lock = threading.Lock()
_intermediates: ContextVar[ExitStack | None] = ContextVar("intermediates", default=None)

Computed = TypeVar("Computed")
Result = TypeVar("Result")


def build_session(
    app_name: str = "careledger", settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. The master and resource settings come from spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.hugeMethodLimit": str(_HUGE_METHOD_LIMIT),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.compress": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's own folder under `spark.checkpoint.dir`, which every executor can reach.

    A local session without the setting gets a temporary folder. A cluster must name one, because files on
    a single machine vanish with it.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="careledger-")
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def own_scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch directory under the checkpoint directory and delete it on exit."""
    directories = ManagedDirectories(spark)
    scratch_dir = directories.new(get_checkpoint_dir(spark), label)
    try:
        yield scratch_dir
    finally:
        directories.discard(scratch_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of `rows` in shared storage and delete it on exit."""
    with own_scratch_folder(rows.sparkSession, label) as scratch_dir:
        yield _materialize_to_parquet(rows, scratch_dir)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` like `checkpoint`, but as Parquet, so reads of wide rows benefit from column pruning.

    The copy is deleted only if it was created during the `compute` step of `run_with_cleanup`.
    """
    if (cleanup_stack := _intermediates.get()) is not None:
        return cleanup_stack.enter_context(staged(rows, label))
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, label))


def run_with_cleanup(
    compute: Callable[[], Computed], action: Callable[[Computed], Result]
) -> Result:
    """Run `action(compute())`, then delete the data staged by `compute`. `action` must write or collect its result."""
    with ExitStack() as cleanup_stack:
        context = copy_context()
        context.run(_intermediates.set, cleanup_stack)
        return action(context.run(compute))


def repartition_if_needed(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan with few partitions across all cores, ahead of expensive per-row work.

    The shuffle is skipped if the scan already has enough partitions.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, unique_key)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Scan a materialized DataFrame and return whether its estimated size is at most `max_bytes`."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    size_bytes = df.agg(
        F.sum(octet_length(concat_ws("", *string_columns)) + 16 * len(df.columns))
    ).first()[0]
    return (size_bytes or 0) <= max_bytes


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint one side of a join, then hint a broadcast join if it fits `max_bytes` or a sort-merge join if not.

    Adaptive query execution would also detect a small side, but only after starting to shuffle the large one. It also
    cannot split a skewed key if a side comes directly from an aggregation on that key, which the checkpoint avoids.
    """
    checkpointed = checkpoint(rows)
    return (
        broadcast(checkpointed)
        if fits_broadcast(checkpointed, max_bytes)
        else checkpointed.hint("merge")
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals. Using Arrow embeds the rows in the query plan and avoids Python tasks."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `rows` to the driver, raising ValueError instead of truncating if there are more than `limit`."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return collected


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 16
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
