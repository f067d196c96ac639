"""Point-in-time history features for patients, doctors and insurers.

History covers strictly earlier dates, so all visits with the same key and date share the same values. Each history
is therefore computed on one row per key and day and then joined back. This limits skew: a key's window partition
has at most one row per calendar day, and joining on key and date distributes its visits across partitions.

If all visits fall on or after a known date, pass it as `since` to avoid most of the shuffling.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from careledger.functions.derived import first_visit_fields
from careledger.functions.lists import alias_columns
from careledger.functions.utc import date_literal
from careledger.operators.spine import totals
from careledger.runtime import broadcast_if_small

DOCTOR_LOAD_DAYS = 30

PATIENT_DAY_TOTALS = ("visits", "high_risk_visits", "rejected_claims")
PATIENT_HISTORY = (
    "prior_visit_count",
    "prior_high_risk_count",
    "prior_rejection_count",
    "prior_rejection_rate",
    "days_since_last_visit",
    "is_first_visit",
    "has_prior_visit",
)
INSURER_HISTORY = ("provider_prior_claim_count", "provider_prior_rejection_rate")

_HISTORY_COUNTS = (
    *PATIENT_HISTORY[:3],
    "doctor_load_30d",
    "provider_prior_claim_count",
)


def _sum_prior_days(column: str, key: str, lookback_days: int | None = None) -> Column:
    """Sum a daily total over each key's prior days, optionally limited to the last `lookback_days`."""
    start = Window.unboundedPreceding if lookback_days is None else -lookback_days
    prior_window = Window.partitionBy(key).orderBy("day_no").rangeBetween(start, -1)
    return coalesce(F.sum(column).over(prior_window), lit(0))


def _aggregate_daily_totals(
    spine: DataFrame, key: str, names: Sequence[str], since: date | None = None
) -> DataFrame:
    """Aggregate the named totals per key and `day_no`.

    Each key's days before `since` are collapsed into one row, which takes their latest `day_no`.
    """
    day_no = unix_date("visit_date")
    if since is None:
        return spine.groupBy(key, day_no.alias("day_no")).agg(*totals(*names))
    period = when(col("visit_date") >= date_literal(since), day_no).alias("period")
    return (
        spine.groupBy(key, period)
        .agg(F.max(day_no).alias("day_no"), *totals(*names))
        .drop("period")
    )


def _restore_visit_date(df: DataFrame) -> DataFrame:
    """Convert `day_no` back to `visit_date`, so that shuffles need only one of the two columns."""
    return df.withColumn("day_no", date_from_unix_date("day_no")).withColumnRenamed(
        "day_no", "visit_date"
    )


def _join_daily_history(visits: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Left-join daily history to visits using a shuffle hash join.

    The history grows with the visits, so it is never broadcast. It is narrow and has one row per key and day, so
    each partition fits in memory and the wide visit rows need no sort.
    """
    return visits.join(
        _restore_visit_date(history).hint("shuffle_hash"), [key, "visit_date"], "left"
    )


def patient_daily_totals(spine: DataFrame) -> DataFrame:
    """Count visits, high-risk visits and rejected claims per patient and visit date."""
    return _restore_visit_date(
        _aggregate_daily_totals(spine, "patient_id", PATIENT_DAY_TOTALS)
    )


def with_patient_history(
    visits: DataFrame, spine: DataFrame, since: date | None = None
) -> DataFrame:
    """Add features for the patient's prior visits, high-risk visits and rejections to spine rows."""
    prior_visits, prior_high_risk, prior_rejections = (
        _sum_prior_days(name, "patient_id") for name in PATIENT_DAY_TOTALS
    )
    last_visit_day = lag("day_no").over(
        Window.partitionBy("patient_id").orderBy("day_no")
    )
    history = _aggregate_daily_totals(
        spine, "patient_id", PATIENT_DAY_TOTALS, since
    ).select(
        "patient_id",
        "day_no",
        prior_visits.alias("prior_visit_count"),
        prior_high_risk.alias("prior_high_risk_count"),
        prior_rejections.alias("prior_rejection_count"),
        (col("day_no") - last_visit_day).alias("days_since_last_visit"),
    )
    derived_columns = {
        "prior_rejection_rate": try_divide(
            "prior_rejection_count", "prior_visit_count"
        ),
        **first_visit_fields(col("prior_visit_count")),
    }
    joined = _join_daily_history(visits, history, "patient_id").withColumns(
        derived_columns
    )
    return joined.select(*visits.columns, *PATIENT_HISTORY)


def with_doctor_load(
    visits: DataFrame, spine: DataFrame, since: date | None = None
) -> DataFrame:
    """Add the attending doctor's visit count over the previous 30 days, excluding the visit date."""
    doctor_load = _sum_prior_days("visits", "doctor_id", DOCTOR_LOAD_DAYS).alias(
        "doctor_load_30d"
    )
    daily_totals = _aggregate_daily_totals(
        spine,
        "doctor_id",
        ["visits"],
        since and since - timedelta(days=DOCTOR_LOAD_DAYS),
    )
    history = daily_totals.select("doctor_id", "day_no", doctor_load)
    return _join_daily_history(visits, history, "doctor_id").select(
        *visits.columns, "doctor_load_30d"
    )


def with_insurer_history(
    visits: DataFrame, spine: DataFrame, since: date | None = None
) -> DataFrame:
    """Add the insurer's prior claim count and rejection rate."""
    key = "insurance_provider"
    prior_claims = _sum_prior_days("claims", key)
    prior_rejections = _sum_prior_days("rejected_claims", key)
    history = _aggregate_daily_totals(
        spine, key, ["claims", "rejected_claims"], since
    ).select(
        key,
        "day_no",
        prior_claims.alias("provider_prior_claim_count"),
        try_divide(prior_rejections, prior_claims).alias(
            "provider_prior_rejection_rate"
        ),
    )
    joined = visits.join(
        broadcast_if_small(_restore_visit_date(history)), [key, "visit_date"], "left"
    )
    return joined.select(*visits.columns, *INSURER_HISTORY)


def _compute_measures_as_of(
    requests: DataFrame, spine: DataFrame, key: str, measures: dict[str, Column]
) -> DataFrame:
    """Compute `measures` for each `key` and `as_of_date` in `requests`.

    Requested dates are unioned into the key's daily totals as rows that contribute no visits.
    """
    requested_dates = requests.select(
        key, col("as_of_date").alias("visit_date"), lit(True).alias("is_asked")
    )
    daily_totals = (
        spine.groupBy(key, "visit_date")
        .agg(*totals(*PATIENT_DAY_TOTALS))
        .unionByName(requested_dates, allowMissingColumns=True)
        .groupBy(key, col("visit_date").alias("as_of_date"))
        .agg(
            F.max("is_asked").alias("is_asked"),
            *[F.sum(name).alias(name) for name in PATIENT_DAY_TOTALS],
        )
        .withColumn("day_no", unix_date("as_of_date"))
    )
    history = daily_totals.withColumns(measures).filter("is_asked")
    return history.select(key, "as_of_date", struct(*measures).alias(f"by_{key}"))


def with_history_as_of(requests: DataFrame, spine: DataFrame) -> DataFrame:
    """Add a `history` struct of patient, doctor and insurer features from visits before each row's `as_of_date`.

    Unknown and null keys get counts of 0, and null days and rates. Both inputs are scanned several times, so they
    should be materialized.
    """
    prior_visits, prior_high_risk, prior_rejections = (
        _sum_prior_days(name, "patient_id") for name in PATIENT_DAY_TOTALS
    )
    prior_window = (
        Window.partitionBy("patient_id")
        .orderBy("day_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_visit_day = F.max(when(col("visits") > 0, col("day_no"))).over(prior_window)
    insurer_claims, insurer_rejections = (
        _sum_prior_days(name, "insurance_provider")
        for name in ("visits", "rejected_claims")
    )
    measures_by_key = {
        "insurance_provider": dict(
            zip(
                INSURER_HISTORY,
                (insurer_claims, try_divide(insurer_rejections, insurer_claims)),
            )
        ),
        "doctor_id": {
            "doctor_load_30d": _sum_prior_days("visits", "doctor_id", DOCTOR_LOAD_DAYS)
        },
        "patient_id": {
            "prior_visit_count": prior_visits,
            "prior_high_risk_count": prior_high_risk,
            "prior_rejection_count": prior_rejections,
            "prior_rejection_rate": try_divide(prior_rejections, prior_visits),
            "days_since_last_visit": col("day_no") - last_visit_day,
        },
    }
    joined, fields = requests, {}
    for key, measures in measures_by_key.items():
        joined = joined.join(
            _compute_measures_as_of(requests, spine, key, measures),
            [key, "as_of_date"],
            "left",
        )
        fields |= {name: col(f"by_{key}")[name] for name in measures}
    fields |= {name: coalesce(fields[name], lit(0)) for name in _HISTORY_COUNTS}
    return joined.select(
        *requests.columns, struct(*alias_columns(fields)).alias("history")
    )


def with_history_intervals(daily_totals: DataFrame) -> DataFrame:
    """Add cumulative history and its validity interval to the output of `patient_daily_totals`.

    Each row is valid from the day after the visit until the patient's history next changes.
    """
    running_window = Window.partitionBy("patient_id").orderBy("visit_date")
    prior_visits, prior_high_risk, prior_rejections = (
        F.sum(name).over(running_window) for name in PATIENT_DAY_TOTALS
    )
    interval_columns = {
        "valid_from": date_add("visit_date", 1),
        "valid_until": date_add(lead("visit_date").over(running_window), 1),
        "prior_visit_count": prior_visits,
        "prior_high_risk_count": prior_high_risk,
        "prior_rejection_count": prior_rejections,
        "prior_rejection_rate": prior_rejections / prior_visits,
    }
    return daily_totals.select("*", *alias_columns(interval_columns))
