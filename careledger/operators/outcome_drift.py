"""Detect drift in actual outcomes. Requires only the spine, not a model or the prediction log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log,
    struct,
    trunc,
    try_divide,
    when,
)

from careledger.domain import RISK_SCORES
from careledger.functions.derived import BILLED_BANDS, billed_band
from careledger.functions.exact import sum_where
from careledger.functions.lists import alias_columns
from careledger.operators.input_drift import PSI_SMOOTHING
from careledger.operators.splits import TimeSplit
from careledger.runtime import checkpoint

# Operating conditions the models were built for. Outside these, the models should be reviewed.
USUAL_REJECTION_RATES = (0.11, 0.17)
USUAL_PEAK_BAND = "15k-30k"
MAX_RISK_PSI = 0.20


def _peak_rejection_band() -> Column:
    """Return an aggregate expression for the billed band with the highest rejection rate.

    Ties resolve to the lower band. The result is null if there are no rejections.
    """

    def build_sort_key(index: int, name: str) -> Column:
        rejected, visits = (
            sum_where(col("band") == name, count_col) for count_col in ("rejected", "n")
        )
        return when(
            rejected > 0,
            struct(
                *alias_columns(
                    {"rate": rejected / visits, "lower": -index, "name": name}
                )
            ),
        )

    return greatest(
        *[build_sort_key(index, name) for index, name in enumerate(BILLED_BANDS)]
    )["name"]


def _class_mix_psi(reference: list[Column], current: list[Column]) -> Column:
    def normalize(counts: list[Column]) -> list[Column]:
        return [
            (count + PSI_SMOOTHING) / (sum(counts) + PSI_SMOOTHING * len(counts))
            for count in counts
        ]

    return sum(
        (cur - ref) * log(cur / ref)
        for ref, cur in zip(normalize(reference), normalize(current))
    )


def monthly_outcomes(spine: DataFrame) -> DataFrame:
    """Compute rejection rate and risk distribution per month and department. Network totals have a null department.

    The risk distribution is compared with the same department's train split. The spine is scanned once and
    pre-aggregated to daily counts.
    """
    daily_df = checkpoint(
        spine.groupBy(
            "visit_date",
            "department",
            "risk_score",
            billed_band(col("billed_amount")).alias("band"),
        ).agg(F.count("*").alias("n"), count_if("is_rejected").alias("rejected"))
    )
    in_train = TimeSplit.of(daily_df).holds("train")
    is_network = col("is_network")
    risk_filters = {name: col("risk_score") == name for name in RISK_SCORES}
    monthly_df = (
        daily_df.withColumn("is_network", explode(lit([False, True])))
        .withColumn("department", when(~is_network, col("department")))
        .groupBy(
            trunc("visit_date", "month").alias("visit_month"),
            "is_network",
            "department",
        )
        .agg(
            F.sum("n").alias("visits"),
            (F.sum("rejected") / F.sum("n")).alias("rejection_rate"),
            _peak_rejection_band().alias("peak_band"),
            *[
                sum_where(is_class, "n").alias(name)
                for name, is_class in risk_filters.items()
            ],
            *[
                sum_where(is_class & in_train, "n").alias(f"train_{name}")
                for name, is_class in risk_filters.items()
            ],
        )
    )
    train_counts = [
        F.sum(f"train_{name}").over(Window.partitionBy("is_network", "department"))
        for name in RISK_SCORES
    ]
    risk_psi = when(
        sum(train_counts) > 0,
        _class_mix_psi(train_counts, [col(name) for name in RISK_SCORES]),
    )
    return monthly_df.select(
        *("visit_month", "department", "visits", "rejection_rate"),
        (is_network & ~col("rejection_rate").between(*USUAL_REJECTION_RATES)).alias(
            "rate_trigger"
        ),
        "peak_band",
        coalesce(col("peak_band") != USUAL_PEAK_BAND, lit(False)).alias("peak_trigger"),
        (col("High") / col("visits")).alias("high_risk_share"),
        try_divide(train_counts[RISK_SCORES.index("High")], sum(train_counts)).alias(
            "train_high_risk_share"
        ),
        risk_psi.alias("risk_psi"),
        coalesce(risk_psi > MAX_RISK_PSI, lit(False)).alias("risk_trigger"),
    )
