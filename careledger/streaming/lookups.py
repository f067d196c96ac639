"""Look up a micro-batch's keys in a large table without a full scan.

Parquet stores min/max statistics for each page. When files are sorted by the lookup key, predicate pushdown
skips the pages that cannot contain the batch's keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, width_bucket

from careledger.runtime import staged

MAX_RANGES = 128


def sorted_lookup_table(df: DataFrame, key: str) -> AbstractContextManager[DataFrame]:
    """Return a context manager that stages a temporary copy of `df` sorted by `key`."""
    return staged(df.repartitionByRange(key).sortWithinPartitions(key), f"by-{key}")


def _build_or_predicate(conditions: Sequence[str]) -> str:
    """Combine conditions into a balanced OR tree to limit depth, since Parquet evaluates filters recursively."""
    mid = len(conditions) // 2
    return (
        f"({_build_or_predicate(conditions[:mid])} OR {_build_or_predicate(conditions[mid:])})"
        if mid
        else conditions[0]
    )


def build_key_range_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a filter of at most MAX_RANGES ranges covering every value of the integer column `key` in `batch_df`."""
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    bucket = width_bucket(
        col(key), lit(float(min_key)), lit(float(max_key) + 1), MAX_RANGES
    )
    ranges = (
        batch_df.filter(isnotnull(key))
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return expr(
        _build_or_predicate(
            [f"({key} >= {lower}L AND {key} <= {upper}L)" for _, lower, upper in ranges]
        )
    )
