"""Read-only checks of a fitted model: training/serving parity, shadow scoring, and what-if simulation."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from careledger.domain import (
    DEFAULT_THRESHOLD,
    MAX_AGE,
    PROTECTED_GROUPS,
    SEED,
    ModelSpec,
)
from careledger.functions.derived import age_band, billed_fields
from careledger.functions.draws import bernoulli_draw
from careledger.functions.exact import MONEY_TOTAL_TYPE
from careledger.functions.lists import explode_rows
from careledger.models.classifier import Classifier
from careledger.operators.economics import flag_top_n
from careledger.operators.log_windows import LogWindow
from careledger.operators.outcomes import (
    filter_claim_rows,
    decode_probabilities,
    with_visit_attributes,
)
from careledger.operators.requests import (
    assemble_inputs,
    extract_payload_inputs,
    request_body,
    parse_request_body,
)
from careledger.runtime import checkpoint
from careledger.sources.tables import Records

SHADOW_WINDOW = LogWindow(span=timedelta(days=30))

_INPUT_TOLERANCE = 1e-9
_PROBABILITY_TOLERANCE = 1e-6


class ParityError(RuntimeError):
    """Raised when the training and serving paths produce different features or predictions for the same visit."""


def _count_input_mismatches(spec: ModelSpec) -> Column:
    def feature_matches(name: str) -> Column:
        served = col(name)
        trained = col("trained")[name]
        if name in spec.categorical:
            return served.eqNullSafe(trained)
        return coalesce(
            F.abs(served - trained) <= F.abs(served) * _INPUT_TOLERANCE,
            served.eqNullSafe(trained),
        )

    return sum((~feature_matches(name)).cast("int") for name in spec.inputs)


def compare_serving_parity(
    trained_model: Classifier, served_model: Classifier, features_df: DataFrame
) -> DataFrame:
    """Score rows directly with `trained_model` and as JSON requests with `served_model`, comparing them in one pass."""
    spec = trained_model.spec
    prediction_cols = ("predicted_class", "probabilities", "p_costly")
    requests = trained_model.predict(features_df).select(
        lit(spec.key).alias("model"),
        "visit_id",
        struct(*spec.inputs, *prediction_cols).alias("trained"),
        request_body(spec).alias("request_body"),
    )
    diffs = [
        F.abs(col("probabilities")[i] - col("trained.probabilities")[i])
        for i in range(len(spec.classes))
    ]
    same_class = col("predicted_class") == col("trained.predicted_class")
    return served_model.predict(assemble_inputs(parse_request_body(requests))).select(
        "model",
        "visit_id",
        col("trained.predicted_class").alias("train_class"),
        col("predicted_class").alias("serve_class"),
        col("trained.p_costly").alias("train_p_costly"),
        col("p_costly").alias("serve_p_costly"),
        _count_input_mismatches(spec).alias("inputs_differing"),
        (same_class & (greatest(*diffs) <= _PROBABILITY_TOLERANCE)).alias("is_match"),
    )


def require_parity(comparison: DataFrame) -> DataFrame:
    """Checkpoint and return a `compare_serving_parity` result, raising `ParityError` on any mismatch."""
    checkpointed_df = checkpoint(comparison)
    mismatch_count = checkpointed_df.filter(
        ~col("is_match") | (col("inputs_differing") > 0)
    ).count()
    if mismatch_count:
        raise ParityError(
            f"{mismatch_count} visits score differently as requests than as training rows"
        )
    return checkpointed_df


def get_shadow_traffic(log: DataFrame, records: Records, how: str) -> DataFrame:
    """Return the model inputs of the last month's claim requests, each with its log `id` and a `logged` struct.

    `logged` holds the served prediction and the visit's outcome. With `how="left"`, unmatched requests are kept.
    """
    recent_df = filter_claim_rows(SHADOW_WINDOW.rows(log)).filter(
        isnotnull("request_payload")
    )
    outcomes = with_visit_attributes(
        recent_df.select("id", "model", "visit_id"), records
    ).drop("model", "visit_id")
    logged_col = struct(
        "predicted_class", "p_costly", "actual_class", *PROTECTED_GROUPS
    ).alias("logged")
    joined_df = (
        decode_probabilities(recent_df)
        .join(outcomes, "id", how)
        .select("id", "model", "request_payload", logged_col)
    )
    return extract_payload_inputs(joined_df, ["id", "model", "logged"])


def compare_shadow_predictions(
    candidate: Classifier, traffic: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compare incumbent and candidate predictions, with the candidate flagging as many requests as the incumbent."""
    predictions = checkpoint(
        candidate.predict(traffic).select(
            "id",
            "logged.actual_class",
            col("logged.predicted_class").alias("incumbent_class"),
            col("logged.p_costly").alias("incumbent_p"),
            (col("logged.p_costly") >= threshold).alias("incumbent_flagged"),
            col("predicted_class").alias("candidate_class"),
            col("p_costly").alias("candidate_p"),
        )
    )
    return flag_top_n(
        predictions,
        "candidate_p",
        predictions.filter("incumbent_flagged").count(),
        "candidate_flagged",
    )


def shadow_summary(comparison: DataFrame, spec: ModelSpec) -> DataFrame:
    """Summarize `compare_shadow_predictions` per model: predicted class distribution and recall on known outcomes."""
    role_predictions = explode_rows(
        {
            "model_role": role,
            "label": col(f"{role}_class"),
            "flagged": col(f"{role}_flagged"),
        }
        for role in ("incumbent", "candidate")
    )
    is_costly = col("actual_class") == spec.costly
    request_count = count("*")
    return (
        comparison.select("actual_class", role_predictions)
        .groupBy("model_role")
        .agg(
            request_count.alias("requests"),
            *[
                (count_if(col("label") == name) / request_count).alias(
                    f"share_{name.lower()}"
                )
                for name in spec.classes
            ],
            count_if("flagged").alias("flagged"),
            try_divide(count_if(col("flagged") & is_costly), count_if(is_costly)).alias(
                "recall_rate"
            ),
        )
    )


@dataclass(frozen=True)
class CaseMixShift:
    """A drift scenario with older patients, more emergencies, one dominant insurer and higher tariffs."""

    added_years: int = 12
    emergency_share: float = 0.45
    insurer_share: float = 0.55
    tariff_factor: Decimal = Decimal("1.6")
    seed: int = SEED

    def apply(self, features_df: DataFrame) -> DataFrame:
        """Apply the shift and recompute derived features. History features are left unchanged."""
        insurer_counts = features_df.groupBy("insurance_provider").count()
        top_insurer = insurer_counts.agg(
            min_by("insurance_provider", struct(-col("count"), "insurance_provider"))
        )

        def replace_randomly(column: str, value: str | None, fraction: float) -> Column:
            return when(
                bernoulli_draw("visit_id", fraction, column, self.seed), value
            ).otherwise(col(column))

        shifted_df = features_df.withColumns(
            {
                "age": least(col("age") + self.added_years, lit(MAX_AGE)),
                "billed_amount": (col("billed_amount") * self.tariff_factor).cast(
                    MONEY_TOTAL_TYPE
                ),
                "department": replace_randomly(
                    "department", "ER", self.emergency_share
                ),
                "insurance_provider": replace_randomly(
                    "insurance_provider", top_insurer.first()[0], self.insurer_share
                ),
            }
        )
        return shifted_df.withColumns(
            {"age_band": age_band(col("age")), **billed_fields(col("billed_amount"))}
        )


def simulate_case_mix_shift(
    model: Classifier, features_df: DataFrame, shift: CaseMixShift
) -> DataFrame:
    """Return each visit's costly-class probability before and after a shift, along with the shifted values."""
    baseline_df = model.predict(features_df).withColumnRenamed("p_costly", "p_before")
    return model.predict(shift.apply(baseline_df)).select(
        "visit_id",
        col("age").alias("shifted_age"),
        col("billed_amount").alias("shifted_billed"),
        col("department").alias("shifted_department"),
        col("insurance_provider").alias("shifted_provider"),
        "p_before",
        col("p_costly").alias("p_after"),
    )
