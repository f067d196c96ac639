"""Data quality diagnostics for floor values, approvals and dates. Each function takes the spine."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    lead,
    lit,
    months_between,
    sequence,
    stddev_samp,
    trunc,
    when,
)

from careledger.domain import BILLED_FLOOR, STAY_FLOOR
from careledger.functions.derived import approved_ratio, billed_band
from careledger.functions.exact import percent, rounded_ratio, sum_where
from careledger.functions.lists import build_summary
from careledger.operators.distributions import (
    HALF,
    compute_distributions,
    unpivot_numeric_columns,
)
from careledger.operators.ordered import global_window
from careledger.operators.profiling import exact_profile
from careledger.runtime import checkpoint

FLOORS = {
    "length_of_stay_hours": float(STAY_FLOOR),
    "billed_amount": float(BILLED_FLOOR),
}
DATE_FIELDS = ("visit_date", "billing_date", "registration_date")


def spine_profile(spine: DataFrame) -> DataFrame:
    """Compute an exact profile of the spine columns, the billed band and the approved ratio.

    The ratio's distinct count is set to null because it would only reflect floating-point precision.
    """
    derived_columns = {
        "billed_band": billed_band(col("billed_amount")),
        "approved_ratio": approved_ratio(),
    }
    profile = exact_profile(spine.withColumns(derived_columns))
    return profile.withColumn(
        "n_unique", when(col("column_name") != "approved_ratio", col("n_unique"))
    )


def capture_floors(spine: DataFrame) -> DataFrame:
    """Count the lengths of stay and billed amounts that equal their floor value.

    Also reports the smallest value above the floor, the share at or below the 1st percentile, and the median.
    """
    fields, p01_level = list(FLOORS), Fraction(1, 100)
    counts = checkpoint(
        unpivot_numeric_columns(spine, fields)
        .groupBy("column_name", "value")
        .agg(F.sum("n").alias("n"))
    )
    distributions = compute_distributions(counts, fields, [p01_level, HALF])

    def build_summary_row(name: str) -> dict[str, object]:
        value = when(col("column_name") == name, col("value"))
        floor = FLOORS[name]
        non_null_count = sum_where(value.isNotNull(), "n")
        floor_count = sum_where(value == floor, "n")
        return {
            "field_name": name,
            "floor_value": floor,
            "n_at_floor": floor_count,
            "pct_at_floor": percent(floor_count, non_null_count, 3),
            "next_value": F.min(when(value > floor, value)),
            "pct_up_to_p01": percent(
                sum_where(value <= distributions[name].quantile(p01_level), "n"),
                non_null_count,
                2,
            ),
            "median_value": lit(distributions[name].quantile(HALF)).cast("double"),
        }

    return build_summary(counts, map(build_summary_row, fields))


def approvals_by_status(spine: DataFrame) -> DataFrame:
    """Summarize approved amount and payment days completeness, and the approved ratio, per claim status."""
    claim_count = F.count("*")
    approved_count = F.count("approved_amount")
    payment_days_count = F.count("payment_days")
    agg_funcs = {"mean": avg, "std": stddev_samp, "min": F.min, "max": F.max}
    return (
        spine.withColumn("ratio", approved_ratio())
        .groupBy("claim_status")
        .agg(
            claim_count.alias("claims"),
            approved_count.alias("approved_present"),
            (claim_count - approved_count).alias("approved_missing"),
            payment_days_count.alias("payment_days_present"),
            percent(claim_count - approved_count, claim_count, 2).alias(
                "approved_missing_pct"
            ),
            percent(payment_days_count, claim_count, 2).alias(
                "payment_days_present_pct"
            ),
            *[
                F.round(agg_func("ratio"), 3).alias(f"ratio_{name}")
                for name, agg_func in agg_funcs.items()
            ],
        )
    )


def date_order(spine: DataFrame) -> DataFrame:
    """Compare billing and registration dates to the visit date, with the billing lag's mean and standard deviation."""
    billing_lag = col("billing_lag_days")
    counts = {
        "billing_before_visit": count_if(billing_lag < 0),
        "billing_on_visit": count_if(billing_lag == 0),
        "billing_after_visit": count_if(billing_lag > 0),
        "lag_over_30_days": count_if(F.abs(billing_lag) > 30),
        "visit_before_registration": count_if(
            col("visit_date") < col("registration_date")
        ),
    }
    summary_rows = [
        *[
            (name, count, percent(count, F.count("*"), 2))
            for name, count in counts.items()
        ],
        ("lag_mean", None, rounded_ratio(F.sum(billing_lag), F.count(billing_lag), 2)),
        ("lag_std", None, F.round(stddev_samp(billing_lag), 2)),
    ]
    return build_summary(
        spine,
        (
            dict(zip(("relation_name", "visits", "measure"), row))
            for row in summary_rows
        ),
    )


def monthly_date_counts(spine: DataFrame) -> DataFrame:
    """Count rows per month for each of the three date fields, filling missing months with zeros."""
    months = spine.select(*[trunc(name, "month").alias(name) for name in DATE_FIELDS])
    counts = (
        months.unpivot([], list(DATE_FIELDS), "field", "month")
        .groupBy("month")
        .agg(*[count_if(col("field") == name).alias(name) for name in DATE_FIELDS])
    )
    # Fill gaps by exploding each populated month into itself and the missing months that follow it.
    next_month = lead("month").over(global_window().orderBy("month"))
    gap_months = coalesce(months_between(next_month, "month").cast("int") - 1, lit(0))
    calendar = counts.withColumn("gap", gap_months).withColumn(
        "step", explode(sequence(lit(0), "gap"))
    )
    return calendar.select(
        add_months("month", "step").alias("month_start"),
        *[
            when(col("step") == 0, col(name)).otherwise(0).alias(f"by_{name}")
            for name in DATE_FIELDS
        ],
    )
