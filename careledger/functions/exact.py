"""Ratio and rounding helpers that avoid floating-point error and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, try_divide, try_mod, when

MONEY_TOTAL_TYPE = "decimal(22,2)"
_EXACT_DECIMAL_TYPE = "decimal(38,2)"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Return the exact quotient rounded half away from zero as a double, or null for a zero denominator.

    Both operands must be counts or amounts with at most two decimal places. Ordinary division causes double
    rounding for quotients just below a midpoint. Truncating to `scale + 1` places first avoids this while
    keeping every digit needed to round correctly.
    """
    multiplier = 10 ** (scale + 1)
    scaled_numerator = as_column(numerator).cast(_EXACT_DECIMAL_TYPE) * multiplier
    scaled_quotient = try_divide(
        scaled_numerator - try_mod(scaled_numerator, denominator), denominator
    )
    return (F.round(scaled_quotient, -1) / multiplier).cast("double")


def percent(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """Return the ratio as a percentage, rounded like `rounded_ratio`."""
    return rounded_ratio(as_column(numerator) * 100, denominator, scale)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))


def to_hundredths(amount: Column | str) -> Column:
    """Convert a value with at most two decimals to integer hundredths for cheap grouping and exact comparison."""
    return (as_column(amount).cast("decimal(14,2)") * 100).cast("bigint")


def nan_as_null(value: Column | str) -> Column:
    return nanvl(value, lit(None).cast("double"))
