"""Review queue for billing specialists: flagged claims that the insurer has not yet adjudicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from careledger.functions.json_values import (
    decode,
    finite_or_null,
    pushdown_barrier,
    string_or_null,
)
from careledger.functions.lists import alias_columns
from careledger.operators.log_windows import first_writes
from careledger.operators.ordered import with_row_index
from careledger.operators.outcomes import filter_claim_rows, decode_probabilities

_DISPLAY_FIELDS_SCHEMA = (
    "billed_amount double, department variant, insurance_provider variant"
)
_QUEUE_COLUMNS = (
    "request_id",
    "queue_rank",
    "visit_id",
    "scored_at",
    "model_version",
    "p_rejected",
    "billed_amount",
    "department",
    "insurance_provider",
    "override_class",
)


def _select_display_fields(log_df: DataFrame) -> DataFrame:
    """Select the fields a specialist may see, dropping protected attributes and the raw payload before any shuffle."""
    payload = col("payload")
    fields = {
        "p_rejected": col("p_costly"),
        "action": decode("decision", "action string")["action"],
        "billed_amount": finite_or_null(payload["billed_amount"]),
        "department": string_or_null(payload["department"]),
        "insurance_provider": string_or_null(payload["insurance_provider"]),
    }
    decoded_df = decode_probabilities(log_df).withColumn(
        "payload", pushdown_barrier(decode("request_payload", _DISPLAY_FIELDS_SCHEMA))
    )
    return decoded_df.select(
        "id",
        "ts",
        "request_id",
        "model",
        "model_version",
        "visit_id",
        *alias_columns(fields),
    )


def build_review_queue(
    log_df: DataFrame, overrides_df: DataFrame, billing: DataFrame
) -> DataFrame:
    """Return unadjudicated claims whose latest prediction was flagged for review, ranked by rejection probability.

    A request without a `visit_id` is treated as a separate claim. The latest override is included for information
    only and affects neither queue membership nor rank.
    """
    scored_df = filter_claim_rows(first_writes(_select_display_fields(log_df)))
    sort_key = struct("ts", "id")
    by_claim = scored_df.groupBy("visit_id", when(isnull("visit_id"), col("id")))
    latest_df = by_claim.agg(
        max_by(struct(*scored_df.columns), sort_key).alias("answer")
    ).select("answer.*")
    adjudicated_df = billing.filter(
        col("claim_status").isin("Paid", "Rejected")
    ).select(col("visit_id").alias("decided"))
    # Claims with a null visit_id never match. Using their log id as the join key avoids skew on null.
    join_condition = (coalesce("visit_id", "id") == col("decided")) & isnotnull(
        "visit_id"
    )
    pending_df = latest_df.filter(col("action") == "review").join(
        adjudicated_df, join_condition, "left_anti"
    )
    latest_overrides_df = overrides_df.groupBy("request_id").agg(
        max_by("override_class", sort_key).alias("override_class")
    )
    ranked_df = with_row_index(
        pending_df.join(latest_overrides_df, "request_id", "left"),
        "place",
        [desc("p_rejected"), "ts", "id"],
    )
    return ranked_df.withColumns(
        {"queue_rank": col("place") + 1, "scored_at": col("ts")}
    ).select(*_QUEUE_COLUMNS)
