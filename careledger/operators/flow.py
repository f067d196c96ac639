"""Patient flow metrics derived from the spine: visit volume, timing and severity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    last_day,
    rank,
    substring,
    trunc,
    weekday,
)

from careledger.functions.derived import day_name
from careledger.functions.exact import percent, rounded_ratio
from careledger.operators.ordered import global_window
from careledger.operators.quantiles import MEDIAN, rank_durations
from careledger.operators.spine import unpivot_dimensions, totals, unique_patients

STAY_DIMENSIONS = (
    "department",
    "visit_type",
    "risk_score",
    "age_band",
    "chronic_flag",
    "gender",
)


def mean_stay() -> Column:
    """Compute the mean length of stay from the `stay_hours` and `visits` totals."""
    return rounded_ratio("stay_hours", "visits", 2).alias("avg_los_hours")


def high_risk_pct(decimal_places: int) -> Column:
    return percent("high_risk_visits", "visits", decimal_places).alias("high_risk_pct")


def daily_flow(spine: DataFrame) -> DataFrame:
    """Compute volume, visit-type mix, high-risk count and mean length of stay for each day with visits."""
    count_columns = (
        "visits",
        "er_visits",
        "opd_visits",
        "icu_visits",
        "high_risk_visits",
    )
    daily = spine.groupBy("visit_date").agg(
        *totals(*count_columns, "stay_hours"), unique_patients()
    )
    return daily.select("visit_date", *count_columns, "unique_patients", mean_stay())


def weekly_flow(daily: DataFrame) -> DataFrame:
    """Roll up `daily_flow` to weeks starting on Monday. Mean length of stay is the unweighted mean of daily means."""
    sum_of_daily_means = F.sum(col("avg_los_hours").cast("decimal(8,2)"))
    return (
        daily.groupBy(trunc("visit_date", "week").alias("week_start"))
        .agg(
            F.sum("visits").alias("visits"),
            F.sum("high_risk_visits").alias("high_risk_visits"),
            rounded_ratio(sum_of_daily_means, count("*"), 2).alias("avg_los_hours"),
        )
        .withColumn("busy_rank", rank().over(global_window().orderBy(desc("visits"))))
    )


def monthly_department_flow(spine: DataFrame) -> DataFrame:
    aggregations = totals(
        "visits", "high_risk_visits", "stay_hours", "total_billed", "total_collected"
    )
    monthly = spine.groupBy("visit_month", "department").agg(
        *aggregations, unique_patients()
    )
    count_columns = ("visits", "unique_patients", "high_risk_visits")
    return monthly.select(
        "visit_month",
        "department",
        *count_columns,
        mean_stay(),
        "total_billed",
        "total_collected",
    )


def monthly_network_flow(spine: DataFrame) -> DataFrame:
    """Compute monthly flow metrics. `is_full_month` is false for partial first or last months, which distort trends."""
    monthly = spine.groupBy("visit_month").agg(
        *totals("visits", "high_risk_visits", "stay_hours"),
        unique_patients(),
        F.min("visit_date").alias("first_date"),
        F.max("visit_date").alias("last_date"),
    )
    starts_in_range = col("visit_month") >= F.min("first_date").over(global_window())
    ends_in_range = last_day("visit_month") <= F.max("last_date").over(global_window())
    return monthly.select(
        "visit_month",
        "visits",
        "high_risk_visits",
        "unique_patients",
        high_risk_pct(2),
        mean_stay(),
        (starts_in_range & ends_in_range).alias("is_full_month"),
    )


def weekday_flow(spine: DataFrame) -> DataFrame:
    by_weekday = spine.groupBy(weekday("visit_date").alias("day_of_week"))
    short_name = substring(day_name(col("day_of_week")), 1, 3).alias("day_name")
    weekday_totals = by_weekday.agg(*totals("visits", "high_risk_visits", "stay_hours"))
    return weekday_totals.select(
        "day_of_week", short_name, "visits", high_risk_pct(2), mean_stay()
    )


def utilization_by_chronic_flag(spine: DataFrame) -> DataFrame:
    aggregations = totals("visits", "high_risk_visits", "stay_hours")
    group_totals = spine.groupBy("chronic_flag").agg(
        *aggregations, count_distinct("patient_id").alias("patients")
    )
    visits_per_patient = rounded_ratio("visits", "patients", 2).alias(
        "visits_per_patient"
    )
    return group_totals.select(
        "chronic_flag",
        "visits",
        "patients",
        visits_per_patient,
        high_risk_pct(1),
        mean_stay(),
    )


def visit_count_distribution(spine: DataFrame) -> DataFrame:
    """Count patients by number of visits."""
    visit_counts = spine.groupBy("patient_id").agg(count("*").alias("visit_count"))
    return visit_counts.groupBy("visit_count").agg(count("*").alias("patients"))


def stay_by_dimension(
    spine: DataFrame, dimensions: tuple[str, ...] = STAY_DIMENSIONS
) -> DataFrame:
    """Compute the mean and exact median length of stay for each value of each dimension.

    `spread_vs_overall` is the group mean minus the overall mean.
    """
    keys = ["dimension", "dimension_value"]
    stays = unpivot_dimensions(spine, dimensions, ["length_of_stay_hours"])
    counts = stays.groupBy(*keys, col("length_of_stay_hours").alias("value")).agg(
        count("*").alias("n")
    )
    group_stats = (
        rank_durations(counts, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("visits"),
            F.sum(col("value") * col("n")).alias("stay_hours"),
            MEDIAN.interpolated().alias("median_los_hours"),
        )
        .select("*", mean_stay())
    )
    # Each dimension covers the whole spine, so its own totals give the overall mean.
    dimension_window = Window.partitionBy("dimension")
    total_visits = F.sum("visits").over(dimension_window)
    total_hours = F.sum("stay_hours").over(dimension_window)
    excess_hours = (
        col("avg_los_hours").cast("decimal(8,2)") * total_visits - total_hours
    )
    mean_difference = rounded_ratio(excess_hours, total_visits, 2).alias(
        "spread_vs_overall"
    )
    return group_stats.select(
        *keys, "visits", "avg_los_hours", "median_los_hours", mean_difference
    )
