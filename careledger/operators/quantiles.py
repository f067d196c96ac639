"""Exact per-group quantiles without collecting a group's values in memory.

Spark's exact `percentile` keeps every distinct value of a group in one task's memory. This module instead
uses value counts ranked with running totals, so that a quantile becomes an ordinary aggregation.
A value counts DataFrame has the group keys, `value` and `n`; ranking adds `n_running` and `n_total`.
For quantiles of entire columns, `compute_distributions` is cheaper.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from careledger.functions.exact import rounded_ratio


def rank_durations(counts_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add running and total counts to decimal(6,2) value counts. The null row is kept but not counted.

    The type has only a million non-negative values regardless of the input row count, so a plain window is
    safe here and avoids range partitioning.
    """
    running_window = Window.partitionBy(*group_keys).orderBy("value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_sum = F.sum(when(col("value").isNotNull(), col("n")))
    return counts_df.withColumns(
        {
            "n_running": count_sum.over(running_window),
            "n_total": count_sum.over(full_window),
        }
    )


@dataclass(frozen=True)
class Quantile:
    """The quantile at level `step / steps`. Its methods build aggregate expressions over ranked value counts.

    Positions are integer multiples of `1 / steps`, so a quantile that falls on a value returns it exactly.
    """

    step: int
    steps: int

    def _position(self) -> Column:
        return (col("n_total") - 1) * self.step

    def lies_below_value(self) -> Column:
        """Return a row-level predicate that is true if the quantile is strictly less than the ranked row's value."""
        return (col("n_running") - col("n")) * self.steps > self._position()

    def neighbours(self) -> tuple[Column, Column, Column]:
        """Return the values that bracket the quantile and its offset from the lower one, in units of `1 / steps`."""
        position = self._position()
        running_count = col("n_running")
        value = col("value")
        lower = F.min(when(running_count * self.steps > position, value))
        upper = F.min(when((running_count - 1) * self.steps >= position, value))
        return lower, upper, F.max(position % self.steps)

    def interpolated(self) -> Column:
        lower, upper, offset = self.neighbours()
        return (lower + (upper - lower) * offset / self.steps).cast("double")

    def rounded(self, places: int) -> Column:
        """Return the interpolated quantile of decimal values, rounded half up from its exact value."""
        lower, upper, offset = self.neighbours()
        return rounded_ratio(
            lower * self.steps + (upper - lower) * offset, lit(self.steps), places
        )


MEDIAN = Quantile(1, 2)
