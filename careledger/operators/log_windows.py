"""Select monitoring windows from the prediction log."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
)

from careledger.functions import utc


def get_max_timestamp(df: DataFrame, column: str = "ts") -> Column:
    """Return the maximum timestamp as a literal, so that filters on it are pushed down to the Parquet scan.

    Trailing windows end at this timestamp instead of the wall-clock time, which keeps reruns deterministic.
    """
    max_micros = df.agg(unix_micros(F.max(column))).first()[0]
    return timestamp_micros(lit(max_micros).cast("bigint"))


def first_writes(log: DataFrame) -> DataFrame:
    """Deduplicate by `request_id`, keeping the earliest row by `ts` and `id`.

    `copies` counts the rows per request. Existing counts are summed, so the function can be applied incrementally.
    """
    value_cols = [name for name in log.columns if name not in ("request_id", "copies")]
    earliest = min_by(struct(*value_cols), struct("ts", "id")).alias("earliest")
    copies = F.sum("copies") if "copies" in log.columns else count("*")
    return (
        log.groupBy("request_id")
        .agg(earliest, copies.alias("copies"))
        .select("request_id", "earliest.*", "copies")
    )


@dataclass(frozen=True)
class LogWindow:
    """A subset of the log: a trailing `span`, a single `caller`, or the time range [`start`, `end`)."""

    span: timedelta | None = None
    caller: str | None = None
    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def parse(cls, text: str) -> LogWindow:
        """Parse `last-week`, `last-day`, `caller:<host>` or `<start>..<end>`. Timestamps default to UTC."""
        trailing_spans = {"last-week": utc.WEEK, "last-day": utc.DAY}
        if text in trailing_spans:
            return cls(span=trailing_spans[text])
        if text.startswith("caller:"):
            return cls(caller=text.removeprefix("caller:"))
        if ".." not in text:
            raise ValueError(
                f"{text!r} is not last-week, last-day, caller:<host> or <start>..<end>"
            )
        bounds = map(datetime.fromisoformat, text.split("..", 1))
        start, end = (
            bound if bound.tzinfo else bound.replace(tzinfo=UTC) for bound in bounds
        )
        if start >= end:
            raise ValueError(f"the window {text!r} ends before it starts")
        return cls(start=start, end=end)

    def locate(self, log: DataFrame) -> tuple[Column, Column]:
        """Return filter predicates for the window and for its comparison baseline.

        The baseline is all earlier rows for a time window, and all other callers for a caller window.
        """
        ts = col("ts")
        if self.caller is not None:
            is_caller = col("client_host").eqNullSafe(self.caller)
            return is_caller, ~is_caller
        if self.span is not None:
            start = utc.shift_timestamp(get_max_timestamp(log), -self.span)
            return ts >= start, ts < start
        return (ts >= self.start) & (ts < self.end), ts < self.start

    def rows(self, log: DataFrame) -> DataFrame:
        return log.filter(self.locate(log)[0])


LAST_WEEK = LogWindow(span=utc.WEEK)
