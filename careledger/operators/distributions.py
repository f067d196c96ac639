"""Exact column quantiles, computed by histogram refinement without sorting or shuffling the values.

The first pass builds a log-scale histogram of each column, recording every bucket's count, minimum and maximum.
This identifies the bucket containing each target rank. Later passes split only those buckets into thousands of
sub-buckets until the rank resolves to a known value. Two or three passes are typical, and only bucket aggregates
are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lit,
    log,
    signum,
    when,
)
from pyspark.sql.types import DataType

from careledger.functions.lists import alias_columns
from careledger.runtime import create_literal_df

HALF = Fraction(1, 2)
DECILES = tuple(Fraction(step, 10) for step in range(1, 10))

# These two constants bound the data collected to the driver, regardless of row count. The log scale yields about
# 4,000 buckets for values from 0.01 to 1e12, and 373,000 for the full range of doubles.
_BUCKETS_PER_LOG_UNIT = 128
_CELLS_PER_SPLIT_PASS = 100_000
_LOG_LOWER_BOUND = math.log(math.ulp(0.0)) - 1


@dataclass(frozen=True)
class Distribution:
    """A column histogram. `cells` holds disjoint, ascending buckets, each with `n` values from `low` to `high`."""

    cells: pd.DataFrame

    @cached_property
    def _ends(self) -> np.ndarray:
        return self.cells["n"].to_numpy().cumsum()

    @property
    def size(self) -> int:
        return int(self.cells["n"].sum())

    @property
    def known_values(self) -> np.ndarray:
        """The distinct bucket minimums and maximums, in ascending order."""
        return np.union1d(self.cells["low"], self.cells["high"])

    def _locate(self, rank: int) -> tuple[int, float | None]:
        """Return the bucket index and value at a zero-based rank. The value is None if the bucket needs splitting."""
        index = int(self._ends.searchsorted(rank, side="right"))
        bucket = self.cells.iloc[index]
        end_rank = self._ends[index]
        if bucket["low"] == bucket["high"] or rank == end_rank - 1:
            return index, float(bucket["high"])
        return index, float(bucket["low"]) if rank == end_rank - bucket["n"] else None

    def _around(self, level: Fraction) -> list[tuple[int, float | None]]:
        position = (self.size - 1) * level
        return (
            [self._locate(math.floor(position)), self._locate(math.ceil(position))]
            if self.size
            else []
        )

    def cells_to_split(
        self, levels: Iterable[Fraction], min_distinct: int
    ) -> pd.DataFrame:
        """Return the buckets to split to resolve the quantiles or to check for `min_distinct` distinct values."""
        if len(self.known_values) < min_distinct:
            return self.cells[
                (self.cells["low"] < self.cells["high"]) & (self.cells["n"] > 2)
            ]
        unresolved_indices = {
            index
            for level in levels
            for index, value in self._around(level)
            if value is None
        }
        return self.cells.iloc[sorted(unresolved_indices)]

    def quantile(self, level: Fraction) -> float | None:
        """Return the quantile at `level`, or None if the distribution is empty.

        `level` must be one of the levels the distribution was computed for. Interpolation uses the values' decimal
        representations, so the midpoint of 10.10 and 10.20 is the double 10.15.
        """
        if not self.size:
            return None
        low, high = (Fraction(repr(value)) for _, value in self._around(level))
        return float(low + (high - low) * ((self.size - 1) * level % 1))


def unpivot_numeric_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into rows of `column_name`, a double `value` and a weight `n` of 1."""
    numeric_df = rows.select(*[col(name).cast("double") for name in columns])
    return numeric_df.unpivot([], list(columns), "column_name", "value").withColumn(
        "n", lit(1)
    )


def _columns_by_type(
    rows: DataFrame, columns: Sequence[str]
) -> dict[DataType, list[str]]:
    groups: dict[DataType, list[str]] = {}
    for name in columns:
        groups.setdefault(rows.schema[name].dataType, []).append(name)
    return groups


def value_counts(
    rows: DataFrame,
    columns: Sequence[str],
    derive_columns: Callable[[Column, DataType], Mapping[str, Column]],
) -> DataFrame:
    """Return the row count `n` per `column_name` and distinct value, with the `derive_columns` output for that value.

    Each task counts one column in its native type, so its hash table stays small and only distinct values are
    converted. Each column is scanned separately, so `rows` should be cached or read from Parquet.
    """

    def count_values(data_type: DataType, names: list[str]) -> DataFrame:
        column_dfs = (
            rows.select(*alias_columns({"place": i, "value": col(name)}))
            for i, name in enumerate(names)
        )
        counts = (
            reduce(DataFrame.union, column_dfs)
            .groupBy("place", "value")
            .agg(count("*").alias("n"))
        )
        output_columns = {
            "column_name": lit(names)[col("place")],
            **derive_columns(col("value"), data_type),
        }
        return counts.select(*alias_columns(output_columns), "n")

    return reduce(
        DataFrame.union,
        (count_values(*group) for group in _columns_by_type(rows, columns).items()),
    )


def _log_bucket_index(value: Column) -> Column:
    """Return a log-scale bucket index that is non-decreasing in `value`. Zero has its own bucket."""
    scaled_log = (
        coalesce(log(F.abs(value)) - _LOG_LOWER_BOUND, lit(0.0)) * _BUCKETS_PER_LOG_UNIT
    )
    return floor(signum(value) * scaled_log)


def _count_by_bucket(values: DataFrame, *bucket_keys: Column) -> pd.DataFrame:
    aggregations = (
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("n").alias("n"),
    )
    buckets = (
        values.groupBy("column_name", *bucket_keys)
        .agg(*aggregations)
        .select("column_name", "low", "high", "n")
    )
    return buckets.toArrow().to_pandas()


def _split_buckets(values: DataFrame, buckets: pd.DataFrame) -> pd.DataFrame:
    """Count values in equal-width sub-buckets of `buckets`. A bucket's minimum and maximum are always separated."""
    value = col("value")
    start = col("start")
    end = col("end")
    ranges = zip(buckets["column_name"], buckets["low"], buckets["high"])
    ranges_df = create_literal_df(
        values.sparkSession, ranges, "column_name string, start double, end double"
    )
    in_range_df = (
        values.where(col("column_name").isin(*buckets["column_name"].unique()))
        .withColumn("magnitude", _log_bucket_index(value))
        .join(
            broadcast(ranges_df.withColumn("magnitude", _log_bucket_index(start))),
            ["column_name", "magnitude"],
        )
        .where(value.between(start, end))
    )
    return _count_by_bucket(
        in_range_df,
        start,
        floor(
            (value - start) / (end - start) * (_CELLS_PER_SPLIT_PASS // len(buckets))
        ),
    )


def compute_distributions(
    values: DataFrame,
    columns: Sequence[str],
    levels: Sequence[Fraction],
    min_distinct: int = 0,
) -> dict[str, Distribution]:
    """Build a histogram of each column, refined until the quantiles at `levels` are exact.

    Each distribution resolves at least `min_distinct` distinct values, or all of them if there are fewer. Nulls and
    non-finite values are skipped. `values` has the schema of `unpivot_numeric_columns` output and is scanned several
    times, so it should come from materialized data.
    """
    finite_values = values.where(F.abs("value") < math.inf)
    buckets = _count_by_bucket(finite_values, _log_bucket_index(col("value")))
    while True:
        buckets = buckets.sort_values("low", ignore_index=True)
        distributions = {
            name: Distribution(buckets[buckets["column_name"] == name])
            for name in columns
        }
        unresolved_buckets = pd.concat(
            dist.cells_to_split(levels, min_distinct) for dist in distributions.values()
        )
        if unresolved_buckets.empty:
            return distributions
        buckets = pd.concat(
            [
                buckets.drop(unresolved_buckets.index),
                _split_buckets(finite_values, unresolved_buckets),
            ]
        )


def compute_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's median for null imputation, or 0 if the column has no values."""
    distributions = (
        compute_distributions(unpivot_numeric_columns(rows, columns), columns, [HALF])
        if columns
        else {}
    )
    return {name: dist.quantile(HALF) or 0.0 for name, dist in distributions.items()}


def compute_decile_edges(
    rows: DataFrame, columns: Sequence[str], min_distinct: int
) -> dict[str, list[float]]:
    """Return bin edges for each column with at least `min_distinct` distinct values.

    The edges are the distinct deciles strictly between the column's minimum and maximum.
    """
    return decile_edges_from_values(
        unpivot_numeric_columns(rows, columns), columns, min_distinct
    )


def decile_edges_from_values(
    values: DataFrame, columns: Sequence[str], min_distinct: int
) -> dict[str, list[float]]:
    """Compute the same edges as `compute_decile_edges` from unpivoted, optionally weighted, values."""
    edges = {}
    for name, dist in compute_distributions(
        values, columns, DECILES, min_distinct
    ).items():
        known_values = dist.known_values
        if len(known_values) >= min_distinct:
            edges[name] = sorted(
                {
                    q
                    for q in map(dist.quantile, DECILES)
                    if known_values[0] < q < known_values[-1]
                }
            )
    return edges


def in_bins(rows: DataFrame, cuts: Mapping[str, Sequence[float]]) -> DataFrame:
    """Replace each column in `cuts` with its bin index, the number of edges at or below the value. Nulls stay null.

    Uses Bucketizer because chained conditions per column would make the generated code too large for the JVM to
    compile.
    """
    splits = {
        name: [-math.inf, *edges, math.inf] for name, edges in cuts.items() if edges
    }
    # Adding zero normalizes -0.0 to 0.0; Bucketizer's binary search would treat them as different values.
    values = {f"_{name}_value": col(name).cast("double") + 0.0 for name in splits}
    binned = rows.withColumns(values)
    if splits:
        column_params = {
            "inputCols": list(values),
            "outputCols": [f"_{name}_bin" for name in splits],
        }
        binned = Bucketizer(
            splitsArray=list(splits.values()), **column_params
        ).transform(binned)
    bins = {
        name: col(f"_{name}_bin") if name in splits else when(isnotnull(name), 0.0)
        for name in cuts
    }
    return binned.select(
        *[
            floor(bins[name]).alias(name) if name in bins else name
            for name in rows.columns
        ]
    )
