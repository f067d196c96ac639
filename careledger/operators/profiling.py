"""Column profiles and histograms for arbitrary tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    min_by,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StructField,
)

from careledger.functions.exact import to_hundredths, percent, rounded_ratio, sum_where
from careledger.functions.lists import build_summary
from careledger.operators.distributions import (
    HALF,
    Distribution,
    compute_distributions,
    value_counts,
)
from careledger.runtime import checkpoint, create_literal_df, staged

QUARTILES = {"p25": Fraction(1, 4), "p50": HALF, "p75": Fraction(3, 4)}

# These give a 0.8% standard error for distinct counts and a rank error within 0.1% for quantiles.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1000


def _scale_factor(kind: DataType) -> int | None:
    """Return 10**scale for decimal types, 1 for integral types and None otherwise."""
    if isinstance(kind, DecimalType):
        return 10**kind.scale
    return 1 if isinstance(kind, IntegralType) else None


def _profile_value_fields(value: Column, kind: DataType) -> dict[str, Column]:
    """Map numeric types to a double `value` field and all other types to a string `text` field.

    Integers and decimals also keep their unscaled value in `units` so that their means are exact.
    """
    units = number = text = lit(None)
    if scale_factor := _scale_factor(kind):
        units = (value * scale_factor).cast("bigint")
        number = units / scale_factor
    elif isinstance(kind, NumericType):
        number = value
    else:
        text = value
    return {
        "value": number.cast("double"),
        "units": units.cast("bigint"),
        "text": text.cast("string"),
    }


def _compute_column_stats(counts_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Compute counts, min/max and moments. Moments are centered on the median to keep precision for large values."""
    n = col("n")
    deviation = col("value") - col("p50")
    is_not_null = col("value").isNotNull() | col("text").isNotNull()
    aggregated_df = (
        counts_df.join(broadcast(columns_df), "column_name")
        .groupBy("column_name")
        .agg(
            F.sum(n).alias("row_count"),
            sum_where(is_not_null, n).alias("size"),
            count_if(is_not_null).alias("n_unique"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum(col("units").cast("decimal(19,0)") * n).alias("total_units"),
            F.sum(n * deviation).alias("first"),
            F.sum(n * deviation * deviation).alias("second"),
            F.sum(n * deviation * deviation * deviation).alias("third"),
        )
    )
    size = col("size").cast("double")
    moment1, moment2, moment3 = (
        try_divide(name, size) for name in ("first", "second", "third")
    )
    mean = col("p50") + moment1
    variance = moment2 - moment1 * moment1
    skew = try_divide(moment3 - 3 * moment1 * moment2 + 2 * moment1**3, variance**1.5)
    corrected_skew = F.round(try_divide(skew * sqrt(size * (size - 1)), size - 2), 3)
    exact_mean = rounded_ratio("total_units", col("size") * col("per_unit"), 2)
    metrics = {
        "n_missing": col("row_count") - col("size"),
        "mean_value": coalesce(exact_mean, F.round(mean, 2)),
        "std_value": F.round(sqrt(try_divide(variance * size, size - 1)), 2),
        "skew_value": when(
            size >= 3, when(variance == 0, 0.0).otherwise(corrected_skew)
        ),
    }
    return columns_df.join(broadcast(aggregated_df), "column_name", "left").withColumns(
        metrics
    )


def _build_column_table(
    table: DataFrame, distributions: Mapping[str, Distribution]
) -> DataFrame:
    rows = [
        (
            field.name,
            _scale_factor(field.dataType),
            *map(distributions[field.name].quantile, QUARTILES.values()),
        )
        for field in table.schema
    ]
    schema = "column_name string, per_unit bigint, p25 double, p50 double, p75 double"
    return create_literal_df(table.sparkSession, rows, schema)


def _profile_from_counts(table: DataFrame, counts_df: DataFrame) -> DataFrame:
    columns_df = _build_column_table(
        table, compute_distributions(counts_df, table.columns, list(QUARTILES.values()))
    )
    modes_df = (
        counts_df.filter(col("text").isNotNull())
        .groupBy("column_name")
        .agg(
            min_by("text", struct(-col("n"), "text")).alias("top_value"),
            F.max("n").alias("top_rows"),
        )
    )
    profile_df = _compute_column_stats(counts_df, columns_df).join(
        broadcast(modes_df), "column_name", "left"
    )
    return profile_df.fillna(0, ["row_count", "n_missing", "n_unique"]).select(
        "column_name",
        "row_count",
        "n_missing",
        percent("n_missing", "row_count", 3).alias("pct_missing"),
        "n_unique",
        *(
            "min_value",
            "p25",
            "p50",
            "mean_value",
            "p75",
            "max_value",
            "std_value",
            "skew_value",
        ),
        "top_value",
        percent("top_rows", "row_count", 2).alias("top_share_pct"),
    )


def exact_profile(table: DataFrame) -> DataFrame:
    """Compute null and distinct counts per column, plus quartiles and moments (numeric) or the mode (non-numeric).

    All metrics are derived from per-column value counts. Each column gets its own single scan, so the table
    should be backed by Parquet or cached.
    """
    with staged(
        value_counts(table, table.columns, _profile_value_fields), "value-counts"
    ) as counts_df:
        return checkpoint(_profile_from_counts(table, counts_df))


def approximate_profile(table: DataFrame) -> DataFrame:
    """Compute exact counts and min/max with approximate distinct counts and quartiles, shuffling only sketches."""

    def build_metrics(field: StructField) -> dict[str, object]:
        column = col(field.name)
        hll_sketch = hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), _SKETCH_BITS
        )
        five_number_summary = [lit(None).cast("double")] * 5
        if isinstance(field.dataType, NumericType):
            number = column.cast("double")
            quartiles = percentile_approx(number, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
            five_number_summary = [
                F.min(number),
                quartiles[0],
                quartiles[1],
                quartiles[2],
                F.max(number),
            ]
        return {
            "column_name": field.name,
            "row_count": count("*"),
            "n_missing": count("*") - count(column),
            "approx_unique": hll_sketch_estimate(hll_sketch),
            **dict(zip(("min_value", *QUARTILES, "max_value"), five_number_summary)),
        }

    return build_summary(table, map(build_metrics, table.schema))


def missing_values(table: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls."""
    n_rows = count("*")
    rows = (
        {"column_name": name, "n_missing": n_rows - count(name), "row_count": n_rows}
        for name in table.columns
    )
    null_counts_df = build_summary(table, rows).filter(col("n_missing") > 0)
    return null_counts_df.withColumn(
        "pct_missing", percent("n_missing", "row_count", 3)
    ).drop("row_count")


def histograms(table: DataFrame, columns: Sequence[str], bins: int = 60) -> DataFrame:
    """Compute equal-width histograms, including empty bins, for columns with at most two decimal places.

    Binning uses integer hundredths, so a value on a boundary between bins always falls in the upper bin.
    A constant column gets a range of width 1 centered on its value.
    """
    scaled_df = table.select(*[to_hundredths(name).alias(name) for name in columns])
    unpivoted_df = scaled_df.unpivot([], list(columns), "field_name", "units").filter(
        col("units").isNotNull()
    )
    counts_df = checkpoint(
        unpivoted_df.groupBy("field_name", "units").agg(count("*").alias("n"))
    )

    min_units = F.min("units")
    max_units = F.max("units")
    padding = when(min_units == max_units, 50).otherwise(0)
    ranges_df = counts_df.groupBy("field_name").agg(
        (min_units - padding).alias("start"),
        (max_units - min_units + 2 * padding).alias("width"),
    )
    bin_no = least(expr(f"(units - start) * {bins} div width"), lit(bins - 1))
    bin_counts_df = (
        counts_df.join(broadcast(ranges_df), "field_name")
        .groupBy("field_name", bin_no.cast("int").alias("bin_no"))
        .agg(F.sum("n").alias("visits"))
    )

    def compute_bin_edge(edge_index: Column) -> Column:
        return rounded_ratio(
            col("start") * bins + col("width") * edge_index, lit(100 * bins), 6
        )

    return (
        ranges_df.withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1))))
        .join(broadcast(bin_counts_df), ["field_name", "bin_no"], "left")
        .select(
            "field_name",
            "bin_no",
            compute_bin_edge(col("bin_no")).alias("bin_low"),
            compute_bin_edge(col("bin_no") + 1).alias("bin_high"),
            coalesce("visits", lit(0)).alias("visits"),
        )
    )
