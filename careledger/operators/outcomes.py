"""Join predictions to ground-truth outcomes.

Evaluation, economics and fairness share one input schema, whether the predictions come from the log or
from a newly scored split: `model`, `actual_class`, `predicted_class`, `probabilities` (an array in the
model's class order), `p_costly`, `split_name`, and the visit's date, protected groups and monetary amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, posexplode

from careledger.domain import CLAIM_OUTCOME, MODELS, PROTECTED_GROUPS
from careledger.functions.json_values import decode, finite_or_null, pushdown_barrier
from careledger.functions.lists import lookup
from careledger.operators.spine import build_spine, join_records
from careledger.runtime import broadcast_if_small
from careledger.sources.tables import Records

VISIT_ATTRIBUTES = ("visit_date", *PROTECTED_GROUPS, "billed_amount", "leakage_amount")
# The spine columns that a monitor needs to evaluate a prediction.
OUTCOME_COLUMNS = (
    "visit_id",
    "visit_date",
    *(spec.target for spec in MODELS.values()),
    "leakage_amount",
)


def model_classes() -> Column:
    """Return the ordered class labels for the row's model."""
    return lookup(
        col("model"), {key: list(spec.classes) for key, spec in MODELS.items()}
    )


def is_costly() -> Column:
    """Return whether the actual class is the costly class that the row's model is meant to detect."""
    return col("actual_class") == lookup(
        col("model"), {key: spec.costly for key, spec in MODELS.items()}
    )


def _actual_class() -> Column:
    """Return the ground-truth label from the spine's target column for the row's model."""
    return lookup(col("model"), {key: col(spec.target) for key, spec in MODELS.items()})


def filter_claim_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("model") == CLAIM_OUTCOME.key)


def decode_probabilities(log: DataFrame) -> DataFrame:
    """Parse the logged JSON into `probabilities` and `p_costly`. Missing probabilities default to 0."""
    schema = ", ".join(
        f"{name} double" for spec in MODELS.values() for name in spec.classes
    )

    def get_probability(class_name: str) -> Column:
        return coalesce(finite_or_null(col("logged")[class_name]), lit(0.0))

    probability_arrays = {
        key: array(*map(get_probability, spec.classes)) for key, spec in MODELS.items()
    }
    p_costly = {key: get_probability(spec.costly) for key, spec in MODELS.items()}
    return (
        log.withColumn("logged", pushdown_barrier(decode("probabilities", schema)))
        .withColumns(
            {
                "probabilities": lookup(col("model"), probability_arrays),
                "p_costly": lookup(col("model"), p_costly),
            }
        )
        .drop("logged")
    )


def with_visit_attributes(
    df: DataFrame, records: Records, few_rows: bool = False
) -> DataFrame:
    """Add the `VISIT_ATTRIBUTES` and the actual class for each row's `model`, dropping visits not in the spine.

    Joining to visits first means that later joins shuffle only the requested visits. It also makes every join
    shuffle both sides, which adaptive query execution requires in order to split a skewed key.
    """
    patients, visits, billing = records
    spine = build_spine(
        patients, join_records(df, visits, "visit_id", few_rows), billing, few_rows
    )
    return spine.select(
        *df.columns, *VISIT_ATTRIBUTES, _actual_class().alias("actual_class")
    )


def with_outcomes(
    log: DataFrame, records: Records, few_rows: bool = False
) -> DataFrame:
    """Inner-join the log to visit outcomes, using the schema described above. Set `few_rows` for a short window."""
    return with_visit_attributes(decode_probabilities(log), records, few_rows)


def get_window_outcomes(window_df: DataFrame, records: Records) -> DataFrame:
    """Return OUTCOME_COLUMNS for the visits in a short log window, filtering out other visits before the joins."""
    visit_ids = broadcast_if_small(window_df.select("visit_id").distinct())
    visits, billing = (
        df.join(visit_ids, "visit_id", "left_semi")
        for df in (records.visits, records.billing)
    )
    return build_spine(records.patients, visits, billing, few_visits=True).select(
        *OUTCOME_COLUMNS
    )


def with_precomputed_outcomes(
    log: DataFrame, outcomes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Like `with_outcomes`, but use a precomputed table of OUTCOME_COLUMNS. A `left` join keeps unmatched rows."""
    return (
        decode_probabilities(log)
        .join(outcomes, "visit_id", how)
        .withColumn("actual_class", _actual_class())
    )


def explode_class_scores(outcomes: DataFrame, *keys: str) -> DataFrame:
    """Return one row per prediction and class, with the class's `score` and an `is_positive` flag."""
    scores = outcomes.select(
        "*", posexplode("probabilities").alias("position", "score")
    )
    class_name = model_classes()[col("position")]
    is_positive = (col("actual_class") == class_name).alias("is_positive")
    return scores.select(*keys, class_name.alias("class_name"), "score", is_positive)
