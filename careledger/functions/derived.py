"""Derived columns shared by reporting, training and scoring: bands, calendar fields and floor flags."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    dayofyear,
    lit,
    log1p,
    month,
    quarter,
    try_divide,
    weekofyear,
    when,
)

from careledger.domain import BILLED_FLOOR
from careledger.functions.exact import to_hundredths

# Band labels and edges. Each edge is the inclusive lower bound of the next band.
AGE_BANDS = ("0-17", "18-34", "35-49", "50-64", "65+")
AGE_EDGES = (18, 35, 50, 65)
BILLED_BANDS = ("<5k", "5k-15k", "15k-30k", "30k+")
BILLED_EDGES = (5000, 15000, 30000)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_FLOOR_TOLERANCE = Decimal("0.00001")


def bucketize(
    value: Column, edges: Sequence[float], labels: Sequence[object]
) -> Column:
    """Return the bucket label for `value`. Lower bounds are inclusive and nulls are preserved."""
    bucket = when(value.isNull(), None)
    for edge, label in zip(edges, labels):
        bucket = bucket.when(value < edge, label)
    return bucket.otherwise(labels[len(edges)])


def age_band(age: Column) -> Column:
    return bucketize(age, AGE_EDGES, AGE_BANDS)


def billed_band(amount: Column) -> Column:
    return bucketize(amount, BILLED_EDGES, BILLED_BANDS)


def is_at_floor(value: Column, floor: Decimal) -> Column:
    """Check whether `value` is within 0.001% of `floor`, which implies equality for stored two-decimal values."""
    tolerance = floor * _FLOOR_TOLERANCE
    return value.between(float(floor - tolerance), float(floor + tolerance))


def billed_fields(amount: Column) -> dict[str, Column]:
    """Return the features derived from the billed amount."""
    return {
        "log_billed_amount": log1p(amount),
        "billed_band": billed_band(amount),
        "billed_at_floor": is_at_floor(amount, BILLED_FLOOR),
    }


def first_visit_fields(prior_visit_count: Column) -> dict[str, Column]:
    return {
        "is_first_visit": prior_visit_count == 0,
        "has_prior_visit": prior_visit_count > 0,
    }


def day_name(day_of_week: Column) -> Column:
    """Return the English weekday name (Monday = 0), regardless of locale."""
    return lit(list(DAY_NAMES))[day_of_week]


def calendar_fields(date_col: Column) -> dict[str, Column]:
    """Return seasonality features, using ISO weeks and weekdays numbered from Monday = 0."""
    weekday = F.weekday(date_col)
    return {
        "visit_month": date_format(date_col, "yyyy-MM"),
        "month": month(date_col),
        "day_of_week": weekday,
        "day_name": day_name(weekday),
        "is_weekend": weekday >= 5,
        "week_of_year": weekofyear(date_col),
        "quarter": quarter(date_col),
        "day_of_year": dayofyear(date_col),
    }


def approved_ratio() -> Column:
    """Return the approved-to-billed ratio, or null if the approved amount is missing or the billed amount is zero."""
    return try_divide(to_hundredths("approved_amount"), to_hundredths("billed_amount"))
