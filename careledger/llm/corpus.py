"""Shared helpers for corpus operators: table readers, row keys, word splitting and staging of intermediate results."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from careledger.runtime import run_with_cleanup, stage
from careledger.sources import files
from careledger.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<unnamed: boolean, doc_id: long, content: long>"

_SMALL_TABLE_BYTES = 256 * 2**20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents. A small single-file table is repartitioned across cores, since per-row work is expensive."""
    path = table_path(data_dir, "documents")
    documents = spark.read.parquet(path)
    if (
        len(documents.inputFiles()) == 1
        and files.size_in_bytes(spark, path) < _SMALL_TABLE_BYTES
    ):
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def held_out() -> Column:
    """Return true for the 20% of ids held out from all training, and for rows with a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_key(*extra_cols: Column) -> Column:
    """Build a key for joining results back to documents. It sorts by `doc_id` with nulls last.

    The key depends only on the row, so it is deterministic across task retries. It is never null, and it
    distinguishes rows that share an id but differ in text or `extra_cols`.
    """
    doc_id = col("doc_id").cast("long")
    content_hash = xxhash64(text_or_empty(), *extra_cols)
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        content_hash.alias("content"),
    )


def key_documents(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return `key` and the row as a `document` struct, which avoids name collisions with an operator's columns."""
    return documents.select(
        row_key(*extra_cols).alias("key"), struct("*").alias("document")
    )


def limit_arrow_batch_size(documents: DataFrame) -> DataFrame:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    Spark's default suits narrow rows. With full texts, each worker ends up holding several copies of a 64 MB batch.
    """
    conf = documents.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return documents


def to_keyed_bytes(documents: DataFrame) -> DataFrame:
    """Select `key` and the UTF-8 encoded `text` as input for Python workers."""
    return limit_arrow_batch_size(documents).select(
        row_key().alias("key"), text_bytes().alias("text")
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Otherwise a lambda re-evaluates it for every element."""
    return transform(array(value), lambda bound: func(bound))[0]


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` to shared storage and clean up the upstream shuffle files.

    The result survives executor loss. In a join it is broadcast only if its measured size is under Spark's
    threshold; otherwise it is reshuffled, which lets adaptive query execution split a skewed key.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored_as(
    label: str,
) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Decorate a function to `store` its result and then clean up the intermediate results it staged."""

    def decorator(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(func)
        def wrapper(*args: object, **kwargs: object) -> DataFrame:
            return run_with_cleanup(
                partial(func, *args, **kwargs), partial(store, label=label)
            )

        return wrapper

    return decorator
