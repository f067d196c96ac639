"""Distributed window operations for groups that are too large for one task.

A standard window processes each group in a single task. Here rows are first range-partitioned into "blocks", so
a large group spans many partitions. Windows then run within each block, and the carry-over from a group's
other blocks is computed from per-block aggregates. Only the first and last group of a block can cross a block
boundary, so the carry-over has at most two rows per block and is always safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from careledger.runtime import checkpoint

Order = Sequence[Column | str]


def global_window() -> WindowSpec:
    """Return an unpartitioned window for small aggregates, such as one row per department or per week."""
    return Window.partitionBy()


def rank_top_n(df: DataFrame, order_by: Order, n: int, output_col: str) -> DataFrame:
    """Return the top `n` rows with a 1-based rank. Each task keeps only its local top `n`."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(
        output_col, row_number().over(global_window().orderBy(*order_by))
    )


def _assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition the rows and add `_part`, a struct of the block ID and group keys.

    Range bounds are sampled, so the result is checkpointed to keep block assignments stable.
    """
    partition_key = struct(spark_partition_id().alias("_block"), *keys)
    return checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn("_part", partition_key)
    )


def _with_block_carry(blocks_df: DataFrame, carry_df: DataFrame) -> DataFrame:
    """Repartition by block ID for `_within_block_window` and join the carry-over.

    Each block gets its own task; hash partitioning would cause skew by colocating some blocks.
    """
    keyed_df = blocks_df.withColumn("_block", col("_part._block"))
    partitioned_df = keyed_df.repartitionById(
        max(blocks_df.rdd.getNumPartitions(), 1), "_block"
    )
    return partitioned_df.join(broadcast(carry_df), "_part", "left")


def _within_block_window(order_by: Order) -> WindowSpec:
    return Window.partitionBy("_block", "_part").orderBy(*order_by)


def _cross_block_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*[col("_part")[key] for key in keys]).orderBy(
        "_part._block"
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, measures: Sequence[str]
) -> DataFrame:
    """Add `<measure>_running` (including the current row) and `<measure>_total` within each group.

    `order_by` must be unique within a group, and measures must not be null.
    """
    blocks_df = _assign_range_blocks(df, keys, order_by)
    preceding_blocks = _cross_block_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_blocks = _cross_block_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_df = (
        blocks_df.groupBy("_part")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            "_part",
            count("*").over(all_blocks).alias("_blocks"),
            struct(
                *[F.sum(name).over(preceding_blocks).alias(name) for name in measures]
            ).alias("_earlier"),
            struct(
                *[F.sum(name).over(all_blocks).alias(name) for name in measures]
            ).alias("_all"),
        )
        .filter(col("_blocks") > 1)
    )
    block_window = _within_block_window(order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name in measures:
        totals[f"{name}_running"] = F.sum(name).over(running_window) + coalesce(
            col("_earlier")[name], lit(0)
        )
        totals[f"{name}_total"] = coalesce(
            col("_all")[name], F.sum(name).over(total_window)
        )
    return (
        _with_block_carry(blocks_df, carry_df)
        .withColumns(totals)
        .select(*df.columns, *totals)
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the lag of the non-null `value_col` within each group in ascending order; null for the first row."""
    blocks_df = _assign_range_blocks(df, keys, order_by)
    carry_df = (
        blocks_df.groupBy("_part")
        .agg(max_by(value_col, struct(*order_by)).alias("_last"))
        .select("_part", lag("_last").over(_cross_block_window(keys)).alias("_carried"))
        .filter(col("_carried").isNotNull())
    )
    previous_value = coalesce(
        lag(value_col).over(_within_block_window(order_by)), "_carried"
    )
    return _with_block_carry(blocks_df, carry_df).select(
        *df.columns, previous_value.alias(output_col)
    )


def with_row_index(df: DataFrame, output_col: str, order_by: Order = ()) -> DataFrame:
    """Add a contiguous 0-based index, sorted by `order_by` if given, otherwise in existing order without a shuffle."""
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        df.withColumns(
            {"_block": spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    )
    preceding_count = F.sum("_rows").over(global_window().orderBy("_block")) - col(
        "_rows"
    )
    offsets = (
        indexed_df.groupBy("_block")
        .agg(count("*").alias("_rows"), F.min("_slot").alias("_first_slot"))
        .select("_block", (preceding_count - col("_first_slot")).alias("_offset"))
    )
    row_index = col("_slot") + col("_offset")
    return indexed_df.join(broadcast(offsets), "_block").select(
        *df.columns, row_index.alias(output_col)
    )
