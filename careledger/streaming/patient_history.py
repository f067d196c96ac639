"""Point-in-time patient history, updated incrementally as visits arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.operators.history import (
    PATIENT_DAY_TOTALS,
    with_history_intervals,
    patient_daily_totals,
)
from careledger.operators.spine import outcome_flags
from careledger.runtime import checkpoint
from careledger.streaming.lookups import build_key_range_filter, sorted_lookup_table
from careledger.streaming.runner import AVAILABLE_NOW, Schedule
from careledger.streaming.sinks import MergeOnReadTable, latest_by

PATIENT_PERIODS = MergeOnReadTable(
    "patient_history",
    "patient_id bigint, valid_from date, valid_until date, prior_visit_count bigint, "
    "prior_high_risk_count bigint, prior_rejection_count bigint, prior_rejection_rate double, "
    "visit_date date, visits bigint, high_risk_visits bigint, rejected_claims bigint",
    latest_by("patient_id", "visit_date"),
    lookup_key="patient_id",
)


def track_patient_history(
    visits: DataFrame,
    patients: DataFrame,
    billing: DataFrame,
    output_dir: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the history intervals of each patient with a new visit, so late visits correct later intervals.

    Each stored interval includes its daily totals, so a patient's history is rebuilt from one row per day without
    rereading earlier visits. Each batch reads only its own key ranges from the stored intervals and from
    column-pruned copies of the patients and claims. Visits without a matching patient or claim are dropped.
    """

    def recompute_intervals(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        patient_filter, visit_filter = (
            build_key_range_filter(batch_df, key) for key in ("patient_id", "visit_id")
        )
        joined_df = batch_df.join(
            patient_ids_df.filter(patient_filter), "patient_id"
        ).join(claims_df.filter(visit_filter), "visit_id")
        new_totals_df = checkpoint(
            patient_daily_totals(joined_df.withColumns(outcome_flags()))
        )
        existing_df = PATIENT_PERIODS.merge(
            stored_df.filter(patient_filter).join(
                new_totals_df, "patient_id", "left_semi"
            )
        )
        grouped_by_day = new_totals_df.unionByName(
            existing_df.select(*new_totals_df.columns)
        ).groupBy("patient_id", "visit_date")
        return with_history_intervals(
            grouped_by_day.agg(
                *[F.sum(name).alias(name) for name in PATIENT_DAY_TOTALS]
            )
        )

    with (
        sorted_lookup_table(
            patients.select("patient_id"), "patient_id"
        ) as patient_ids_df,
        sorted_lookup_table(
            billing.select("visit_id", "claim_status"), "visit_id"
        ) as claims_df,
    ):
        intervals_df = PATIENT_PERIODS.maintain(
            visits, output_dir, schedule, recompute_intervals
        )
    return intervals_df.drop("visit_date", *PATIENT_DAY_TOTALS)
