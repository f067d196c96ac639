"""Safe casts for the string cells of an extract. Malformed or out-of-range values become null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, trim, when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

# Spark's casts are lenient (accepting '30d', 'Infinity', '2024-03'), so validate the format first.
NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_PLAIN_INTEGER_PATTERN = r"\A[0-9]+\z"

# Digits that are safe to strip: the tail of a very large negative exponent, which would stall the cast, and
# decimal places beyond the 19th, which could round up into the integer part when casting to an integer.
_EXCESS_DIGITS_PATTERN = r"([eE]-0*[1-9][0-9]{3})[0-9]+|(\.[0-9]{19})[0-9]+ *\z"


def is_missing(cell: Column) -> Column:
    """Check whether a cell is null, empty, all spaces, or the `NaN` placeholder written by DataFrame exports."""
    return cell.isNull() | (trim(cell) == "") | (cell == "NaN")


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to `data_type`. Strings are not trimmed, integers are truncated and decimals round half up."""
    if isinstance(data_type, StringType):
        return when(~is_missing(cell), cell)
    if isinstance(data_type, DateType):
        return when(cell.rlike(_DATE_PATTERN), cell.try_cast(data_type))
    normalized = regexp_replace(cell, _EXCESS_DIGITS_PATTERN, "$1$2")
    if isinstance(data_type, DecimalType):
        return when(cell.rlike(NUMBER_PATTERN), normalized.try_cast(data_type))
    if isinstance(data_type, IntegralType):
        decimal_value = normalized.try_cast("decimal(38,19)")
        # Cast via bigint to truncate the decimal exactly; narrower casts go through a double.
        bigint_value = when(cell.rlike(_PLAIN_INTEGER_PATTERN), cell.try_cast("bigint"))
        return bigint_value.when(
            cell.rlike(NUMBER_PATTERN), decimal_value.try_cast("bigint")
        ).try_cast(data_type)
    raise TypeError(f"cells cannot be parsed as {data_type.simpleString()}")
