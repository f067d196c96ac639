"""Fill missing request history fields from stored records instead of defaulting to no history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, try_divide, when

from careledger.operators.history import with_history_as_of
from careledger.operators.requests import HISTORY_FIELDS, missing_history_fields
from careledger.operators.spine import build_spine
from careledger.runtime import stage
from careledger.sources.tables import Records

_HISTORY_SOURCES = (
    "patient_id",
    "doctor_id",
    "insurance_provider",
    "visit_date",
    "is_high_risk",
    "is_rejected",
)


def with_stored_history(fields: DataFrame, records: Records) -> DataFrame:
    """Fill missing history fields of valid requests that have a `visit_id`, and list them in `defaults_applied`.

    `patient_id` and `doctor_id` come from the stored visit; the insurer comes from the request. History is cut off
    before `as_of_date`, the earlier of the request's and the stored visit date, so that a wrong date cannot leak a
    claim's own outcome. Caller-provided values always take precedence. If the caller provides both the rejection
    and visit counts, a missing rejection rate is derived from them.
    """
    visits_df = records.visits.select(
        "visit_id", "patient_id", "doctor_id", col("visit_date").alias("as_of_date")
    )
    as_of_df = fields.join(visits_df, "visit_id", "left").withColumn(
        "as_of_date", least("visit_date", "as_of_date")
    )
    spine = build_spine(*records).select(*_HISTORY_SOURCES)
    # Stage both inputs so that each of the three history lookups reads only the columns it needs.
    staged_dfs = stage(as_of_df, "asked-history"), stage(spine, "history-sources")

    filled_cols = {
        name: coalesce(name, col("history")[name]) for name in HISTORY_FIELDS
    }
    prior_rejections = col("prior_rejection_count")
    prior_visits = col("prior_visit_count")
    sent_rate = coalesce(
        "prior_rejection_rate", try_divide(prior_rejections, prior_visits)
    )
    has_counts = prior_rejections.isNotNull() & prior_visits.isNotNull()
    filled_cols["prior_rejection_rate"] = when(has_counts, sent_rate).otherwise(
        filled_cols["prior_rejection_rate"]
    )
    enriched_df = with_history_as_of(*staged_dfs).withColumn(
        "defaults_applied", missing_history_fields()
    )
    return enriched_df.withColumns(filled_cols).drop("history")
