"""The feature frame: one row per visit with its targets and the features available before the outcome."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id, struct

from careledger.domain import STAY_FLOOR
from careledger.functions.derived import (
    age_band,
    is_at_floor,
    billed_fields,
    calendar_fields,
)
from careledger.functions.utc import date_literal
from careledger.operators.history import (
    with_doctor_load,
    with_insurer_history,
    with_patient_history,
)
from careledger.runtime import checkpoint, fits_broadcast

FRAME_COLUMNS = (
    "visit_id",
    "patient_id",
    "visit_date",
    "target_risk_score",
    "target_claim_status",
    "target_is_high_risk",
    "target_is_rejected",
    "prior_visit_count",
    "prior_high_risk_count",
    "prior_rejection_count",
    "is_first_visit",
    "days_since_last_visit",
    "has_prior_visit",
    "prior_rejection_rate",
    "department",
    "visit_type",
    "age",
    "age_band",
    "gender",
    "city",
    "chronic_flag",
    "doctor_id",
    "doctor_load_30d",
    "length_of_stay_hours",
    "los_at_floor",
    "risk_score",
    "billed_amount",
    "log_billed_amount",
    "billed_band",
    "billed_at_floor",
    "insurance_provider",
    "provider_prior_claim_count",
    "provider_prior_rejection_rate",
    "visit_month",
    "month",
    "day_of_week",
    "day_name",
    "is_weekend",
    "week_of_year",
    "quarter",
    "day_of_year",
)

_SOURCE_COLUMNS = (
    "visit_id",
    "patient_id",
    "visit_date",
    "department",
    "visit_type",
    "doctor_id",
    "age",
    "gender",
    "city",
    "chronic_flag",
    "insurance_provider",
    "length_of_stay_hours",
    "risk_score",
    "is_high_risk",
    "billed_amount",
    "claim_status",
    "is_rejected",
)
# These columns account for over half of a visit row's size but have few distinct combinations.
_CATEGORIES = (
    "department",
    "visit_type",
    "gender",
    "city",
    "chronic_flag",
    "insurance_provider",
    "risk_score",
    "is_high_risk",
    "claim_status",
    "is_rejected",
)


def feature_sources(spine: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the spine columns needed to compute features, plus `extra_columns`."""
    return spine.select(*_SOURCE_COLUMNS, *extra_columns)


def _with_doctor_and_patient_history(
    visits: DataFrame, spine: DataFrame, since: date | None
) -> DataFrame:
    """Add doctor and patient history, each of which shuffles the visits.

    To reduce shuffle size, the categorical columns are dictionary-encoded as a single ID and decoded afterwards,
    unless the lookup table is too large to broadcast.
    """

    def with_histories(df: DataFrame) -> DataFrame:
        return with_patient_history(with_doctor_load(df, spine, since), spine, since)

    lookup = checkpoint(
        visits.select(*_CATEGORIES)
        .distinct()
        .withColumn("kind", monotonically_increasing_id())
    )
    if not fits_broadcast(lookup):
        return with_histories(visits)
    # A struct join key is null-safe: null fields compare equal, so every visit matches an ID.
    categories = struct(*_CATEGORIES).alias("categories")
    encoded = visits.select("*", categories).join(
        broadcast(lookup.select(categories, "kind")), "categories"
    )
    return (
        with_histories(encoded.drop("categories", *_CATEGORIES))
        .join(broadcast(lookup), "kind")
        .drop("kind")
    )


def feature_frame(
    spine: DataFrame, since: date | None = None, by_date: bool = False
) -> DataFrame:
    """Build features for all visits, or those on or after `since`. History always uses the full spine.

    The spine is scanned five times, so pass a materialized copy of its `feature_sources`. With `by_date`, each
    partition is sorted by date. The small insurer history and the derived columns are added last to keep shuffled
    and sorted rows narrow.
    """
    visits = feature_sources(spine)
    if since is not None:
        visits = visits.filter(col("visit_date") >= date_literal(since))
    visits = with_insurer_history(
        _with_doctor_and_patient_history(visits, spine, since), spine, since
    )
    if by_date:
        visits = visits.sortWithinPartitions("visit_date")
    derived_columns = {
        "target_risk_score": col("risk_score"),
        "target_claim_status": col("claim_status"),
        "target_is_high_risk": col("is_high_risk"),
        "target_is_rejected": col("is_rejected"),
        "age_band": age_band(col("age")),
        "los_at_floor": is_at_floor(col("length_of_stay_hours"), STAY_FLOOR),
        **billed_fields(col("billed_amount")),
        **calendar_fields(col("visit_date")),
    }
    return visits.withColumns(derived_columns).select(*FRAME_COLUMNS)
