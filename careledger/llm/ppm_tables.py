"""Distributed `ppm` context trees and code lengths, for count tables too large for a single process.

Each join matches an n-gram to its context or to its next shorter suffix, so at most 256 rows share a join key.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log2,
    sequence,
    shiftright,
    sort_array,
    struct,
)

from careledger.llm.corpus import store, stored_as


class ContextTreeTables(NamedTuple):
    """The DataFrame equivalent of `ppm.ContextLevel`, for every `lang` and context `length`."""

    grams: DataFrame
    contexts: DataFrame


def _last_bytes(num_bytes: Column | int) -> Column:
    return col("gram").bitwiseAND(
        call_function("shiftleft", lit(1).cast("long"), lit(8) * num_bytes) - 1
    )


def _with_context_and_suffix(grams: DataFrame, length: Column | int) -> DataFrame:
    return grams.withColumns(
        {"context": shiftright("gram", 8), "shorter": _last_bytes(length)}
    )


def build_tree_tables(max_order_grams: DataFrame, order: int) -> ContextTreeTables:
    """Build the levels for context lengths 0 to `order` from the `count` of each highest-order `gram` per `lang`."""
    length, count = col("length"), col("count")
    levels = max_order_grams.withColumn("length", explode(sequence(lit(0), lit(order))))
    grams = levels.groupBy("lang", "length", _last_bytes(length + 1).alias("gram")).agg(
        F.sum(count).alias("count")
    )
    grams = store(grams, "tree-grams")
    suffix_counts = grams.select(
        "lang",
        (length + 1).alias("length"),
        col("gram").alias("shorter"),
        count.alias("below"),
    )
    contexts = (
        _with_context_and_suffix(grams, length)
        .join(suffix_counts, ["lang", "length", "shorter"], "left")
        .groupBy("lang", "length", "context")
        .agg(
            F.count("*").alias("kinds"),
            F.sum(count + 1).alias("total"),
            F.sum(coalesce("below", lit(1))).alias("ruled_out"),
        )
    )
    return ContextTreeTables(grams, store(contexts, "tree-contexts"))


@stored_as("gram-bits")
def gram_bits(
    tree: ContextTreeTables, wanted: DataFrame, languages: list[str], order: int
) -> DataFrame:
    """Compute the code length of the last byte of each distinct `gram` in `wanted`.

    The `bits` array has one entry per language, in code point order. Levels are processed from the empty context
    up, tracking the code length as log2(`total`) + `rest`. The terms are kept separate because an escape from the
    next longer context subtracts its excluded counts from `total`. The order -1 fallback counts all 256 bytes once.
    """
    wanted = store(wanted.select("gram").distinct(), "wanted-grams")
    backoff_bits = log2((col("total_below") - col("ruled_out")) / col("kinds")) + col(
        "rest_below"
    )
    total = coalesce("total", "total_below")
    residual_bits = coalesce(-log2("count"), backoff_bits, "rest_below")

    def get_suffixes(num_bytes: int) -> DataFrame:
        suffixes = wanted.select(_last_bytes(num_bytes).alias("gram")).distinct()
        return suffixes.select(explode(lit(languages)).alias("lang"), "gram")

    code_lengths = get_suffixes(0).withColumns({"total": lit(256), "rest": lit(0.0)})
    for length in range(order + 1):
        grams, contexts = (
            table.filter(col("length") == length).drop("length") for table in tree
        )
        code_lengths = (
            _with_context_and_suffix(get_suffixes(length + 1), length)
            .join(
                code_lengths.toDF("lang", "shorter", "total_below", "rest_below"),
                ["lang", "shorter"],
                "left",
            )
            .join(contexts, ["lang", "context"], "left")
            .join(grams, ["lang", "gram"], "left")
            .select("lang", "gram", total.alias("total"), residual_bits.alias("rest"))
        )
    bits_by_language = collect_list(
        struct("lang", (log2("total") + col("rest")).alias("bits"))
    )
    return code_lengths.groupBy("gram").agg(
        sort_array(bits_by_language)["bits"].alias("bits")
    )
