"""Time-based train, validation and test splits. Models are always evaluated on visits after their training period."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from careledger.domain import MODELS
from careledger.functions.exact import percent, sum_where
from careledger.functions.lists import any_of, explode_rows
from careledger.functions.utc import date_literal
from careledger.runtime import checkpoint

SPLITS = ("train", "val", "test")

# Fallback start date when there are no visits to split.
_EPOCH = date(1970, 1, 1)


class EmptySplitError(ValueError):
    """Raised when the visit dates do not cover every split."""


@dataclass(frozen=True)
class SplitMonths:
    """The lengths of the train and validation periods in months. The test period is open-ended."""

    train: int = 9
    val: int = 1


DEFAULT_SPLIT_MONTHS = SplitMonths()


def _add_months(start_date: date, months: int) -> date:
    """Add calendar months, clamping the day to the end of the resulting month."""
    year, month_index = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(
        year, month_index + 1, min(start_date.day, monthrange(year, month_index + 1)[1])
    )


@dataclass(frozen=True)
class TimeSplit:
    val_start: date
    test_start: date

    @classmethod
    def starting(cls, first_date: date | None, months: SplitMonths) -> TimeSplit:
        val_start = _add_months(first_date or _EPOCH, months.train)
        return cls(val_start, _add_months(val_start, months.val))

    @classmethod
    def of(
        cls, visits: DataFrame, months: SplitMonths = DEFAULT_SPLIT_MONTHS
    ) -> TimeSplit:
        """Compute the split boundaries in calendar months from the earliest visit."""
        return cls.starting(visits.agg(F.min("visit_date")).first()[0], months)

    def name_of(self, visit_date: date) -> str:
        return SPLITS[(visit_date >= self.val_start) + (visit_date >= self.test_start)]

    def holds(self, split_name: str) -> Column:
        """Return the split's range predicate on `visit_date`, which can be pushed down to skip files."""
        visit_date = col("visit_date")
        val_start = date_literal(self.val_start)
        test_start = date_literal(self.test_start)
        predicates = {
            "train": visit_date < val_start,
            "val": (visit_date >= val_start) & (visit_date < test_start),
            "test": visit_date >= test_start,
        }
        return predicates[split_name]

    def label(self, visits: DataFrame) -> DataFrame:
        """Add the `split_name` column."""
        split_name = (
            when(self.holds("train"), "train")
            .when(self.holds("test"), "test")
            .otherwise("val")
        )
        return visits.withColumn("split_name", split_name)

    def extents(self, daily_counts: Mapping[date, int]) -> dict[str, dict]:
        """Return the row count and date range of each split. Raises `EmptySplitError` if any split is empty."""
        dates_by_split = {
            name: [day for day in daily_counts if self.name_of(day) == name]
            for name in SPLITS
        }
        if empty_splits := [name for name in SPLITS if not dates_by_split[name]]:
            raise EmptySplitError(f"no visits fall into: {', '.join(empty_splits)}")
        return {
            name: {
                "rows": sum(map(daily_counts.get, dates)),
                "start": min(dates),
                "end": max(dates),
            }
            for name, dates in dates_by_split.items()
        }


@dataclass(frozen=True)
class SplitFrame:
    """A materialized DataFrame labeled with `split_name`, validated to have rows in all three splits."""

    rows: DataFrame
    months: SplitMonths
    split: TimeSplit
    extents: dict[str, dict]

    @classmethod
    def of(
        cls, df: DataFrame, months: SplitMonths = DEFAULT_SPLIT_MONTHS
    ) -> SplitFrame:
        """Split `df` by date, deriving the boundaries and extents from daily row counts collected in a single pass."""
        daily_counts = dict(df.groupBy("visit_date").count().collect())
        split = TimeSplit.starting(min(daily_counts, default=None), months)
        return cls(split.label(df), months, split, split.extents(daily_counts))

    def part(self, *split_names: str) -> DataFrame:
        return self.rows.filter(any_of(map(self.split.holds, split_names)))

    def joined(self, attributes_df: DataFrame) -> SplitFrame:
        """Return a copy with `attributes_df` left-joined on `visit_id`."""
        return replace(self, rows=self.rows.join(attributes_df, "visit_id", "left"))

    def window(self) -> dict:
        """Return the row count and date range across all splits."""
        row_count = sum(extent["rows"] for extent in self.extents.values())
        return {
            "rows": row_count,
            "start": str(self.extents["train"]["start"]),
            "end": str(self.extents["test"]["end"]),
        }


def class_balance(
    spine: DataFrame, months: SplitMonths = DEFAULT_SPLIT_MONTHS
) -> DataFrame:
    """Report the row count, date range and class distribution of both targets, per split and overall (`all`)."""
    targets = [spec.target for spec in MODELS.values()]
    daily_counts_df = checkpoint(
        spine.groupBy("visit_date", *targets).agg(count("*").alias("n"))
    )
    class_indicators = explode_rows(
        {
            "target_name": spec.target,
            "class_name": name,
            "is_class": col(spec.target) == name,
        }
        for spec in MODELS.values()
        for name in spec.classes
    )
    return (
        SplitFrame.of(daily_counts_df, months)
        .rows.withColumn("split_name", explode(array("split_name", lit("all"))))
        .select("split_name", "visit_date", "n", class_indicators)
        .groupBy("split_name", "target_name", "class_name")
        .agg(
            F.sum("n").alias("split_rows"),
            F.min("visit_date").alias("first_date"),
            F.max("visit_date").alias("last_date"),
            sum_where(col("is_class"), "n").alias("class_rows"),
        )
        .withColumn("share_pct", percent("class_rows", "split_rows", 2))
    )
