"""Expressions built from lists of named conditions or constants."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    inline,
    lit,
    struct,
    when,
)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def is_not_true(condition: Column) -> Column:
    """Return true if `condition` is false or null."""
    return ~coalesce(condition, lit(False))


def first_name_where(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions, in order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def lookup(key_col: Column, mapping: Mapping[object, object]) -> Column:
    """Look up `key_col` in a small mapping of literals or expressions, returning null for unmatched keys."""
    return coalesce(
        *[when(key_col == key, lit(value)) for key, value in mapping.items()]
    )


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    return [lit(value).alias(name) for name, value in columns.items()]


def _to_struct_array(rows: Iterable[Mapping[str, object]]) -> Column:
    return array(*[struct(*alias_columns(row)) for row in rows])


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that emits one row per mapping of column names to literals or expressions."""
    return inline(_to_struct_array(rows))


def build_summary(df: DataFrame, rows: Iterable[Mapping[str, object]]) -> DataFrame:
    """Aggregate `df` in a single pass, with one output row per mapping of column names to literals or aggregates."""
    return df.agg(_to_struct_array(rows).alias("lines")).select(inline("lines"))
