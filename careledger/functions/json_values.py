"""Strict JSON decoding: a value of the wrong JSON type is null instead of being coerced."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode(text: Column | str, schema: str) -> Column:
    """Parse JSON against a declared schema.

    Spark coerces any value to text for a `string` field. To accept only JSON strings, declare the field as
    `variant` and read it with `string_or_null`.
    """
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def decode_strict_object(text: Column, fields: str) -> Column:
    """Parse like `decode`, but return null unless the text is exactly one complete JSON object.

    The parser ignores trailing content after the first value. To detect it, the text is wrapped in a two-element
    array ending in a checksum sentinel, and is accepted only if the second parsed element matches that checksum.
    """
    checksum = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"_end":'), checksum.cast("string"), lit("}]")
    )
    elements = decode(wrapped, f"array<struct<{fields}, _end: bigint>>")

    def extract_valid_object(parsed: Column) -> Column:
        return when(
            (size(parsed) == 2) & (get(parsed, 1)["_end"] == checksum), get(parsed, 0)
        )

    return transform(array(elements), extract_valid_object)[0]


def string_or_null(variant: Column) -> Column:
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and values that overflow a double with null."""
    return when(F.abs(number) <= sys.float_info.max, number)


def pushdown_barrier(value: Column) -> Column:
    """Return `value` unchanged through a generator expression to block predicate pushdown.

    This stops Spark from duplicating the parse expression for every filter on a field of a parsed document.
    """
    return explode(array(value))
