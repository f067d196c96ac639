"""Scoring request schema, validation, and conversion of JSON bodies to model inputs."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    rint,
    size,
    struct,
    to_json,
    transform,
    when,
)

from careledger.domain import (
    CLAIM_OUTCOME,
    MAX_AGE,
    MODELS,
    STAY_FLOOR,
    KnownValues,
    ModelSpec,
)
from careledger.functions.cells import NUMBER_PATTERN
from careledger.functions.derived import (
    age_band,
    is_at_floor,
    billed_fields,
    calendar_fields,
    first_visit_fields,
)
from careledger.functions.json_values import (
    decode,
    decode_strict_object,
    finite_or_null,
    pushdown_barrier,
    string_or_null,
)
from careledger.functions.lists import is_not_true, lookup, alias_columns, names_where
from careledger.operators.log_windows import first_writes


@dataclass(frozen=True)
class NumberField:
    """Validation rules and default value for a finite, non-negative numeric field."""

    whole: bool = False
    at_most: float = sys.float_info.max
    default: float | None = None

    def accepts(self, value: Column) -> Column:
        in_range = value.between(0, self.at_most)
        return in_range & (value == rint(value)) if self.whole else in_range


CATEGORY_FIELDS = (
    "department",
    "visit_type",
    "gender",
    "city",
    "insurance_provider",
    "risk_score",
)

# Optional fields. Missing counts default to 0 (no history); the rest stay null for the model to impute.
HISTORY_FIELDS = {
    "prior_visit_count": NumberField(whole=True, default=0.0),
    "prior_high_risk_count": NumberField(whole=True, default=0.0),
    "prior_rejection_count": NumberField(whole=True, default=0.0),
    "days_since_last_visit": NumberField(),
    "prior_rejection_rate": NumberField(at_most=1),
    "doctor_load_30d": NumberField(whole=True, default=0.0),
    "provider_prior_claim_count": NumberField(default=0.0),
    "provider_prior_rejection_rate": NumberField(at_most=1),
}

NUMBER_FIELDS = {
    "age": NumberField(whole=True, at_most=MAX_AGE),
    "billed_amount": NumberField(),
    "length_of_stay_hours": NumberField(),
    **HISTORY_FIELDS,
}

REQUEST_FIELDS = ("visit_date", "chronic_flag", *CATEGORY_FIELDS, *NUMBER_FIELDS)
CLAIM_FIELDS = ("risk_score", "billed_amount", "length_of_stay_hours")

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def request_fields(spec: ModelSpec) -> list[str]:
    """Return the field names allowed in a request to this model."""
    return [
        name
        for name in REQUEST_FIELDS
        if spec.key == CLAIM_OUTCOME.key or name not in CLAIM_FIELDS
    ]


def _is_claim_request() -> Column:
    return col("model") == CLAIM_OUTCOME.key


def _body_schema(quoted_numbers: bool) -> str:
    """Build the request body schema. Declaring a number as `string` reads its text whether or not it is quoted."""
    field_types = {"visit_date": "string", "chronic_flag": "variant"}
    field_types |= dict.fromkeys(CATEGORY_FIELDS, "variant")
    field_types |= dict.fromkeys(
        NUMBER_FIELDS, "string" if quoted_numbers else "double"
    )
    return ", ".join(f"{name}: {data_type}" for name, data_type in field_types.items())


def _parse_number(text: Column) -> Column:
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def _parse_field_values(body: Column, quoted_numbers: bool) -> dict[str, Column]:
    """Return a typed column for each field of a decoded body. Missing or unparseable values become null."""
    flag_json = to_json(body["chronic_flag"])
    flag_number = _parse_number(
        body["chronic_flag"].cast("string") if quoted_numbers else flag_json
    )
    flag = when(flag_json == "true", 1.0).when(flag_json == "false", 0.0)
    return {
        "visit_date": when(
            body["visit_date"].rlike(_DATE_PATTERN), body["visit_date"].try_cast("date")
        ),
        "chronic_flag": flag.when(flag_number == 1, 1.0).when(flag_number == 0, 0.0),
        **{name: string_or_null(body[name]) for name in CATEGORY_FIELDS},
        **{
            name: (
                _parse_number(body[name])
                if quoted_numbers
                else finite_or_null(body[name])
            )
            for name in NUMBER_FIELDS
        },
    }


def parse_payload_fields(
    log_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Parse request fields from log rows with a payload, without validation. JSON type mismatches become null."""
    payload = decode("request_payload", f"struct<{_body_schema(quoted_numbers=False)}>")
    df = log_df.filter(isnotnull("request_payload")).select(
        *passthrough_cols, pushdown_barrier(payload).alias("body")
    )
    return df.select(
        *passthrough_cols,
        *alias_columns(_parse_field_values(col("body"), quoted_numbers=False)),
    )


def _error_struct(field_name: Column | str, error_type: str) -> Column:
    return struct(
        lit(field_name).alias("field_name"), lit(error_type).alias("error_type")
    )


def _field_error(name: str, known: KnownValues) -> Column:
    value = col(name)
    if name in NUMBER_FIELDS:
        is_invalid = is_not_true(NUMBER_FIELDS[name].accepts(value))
    elif name in CATEGORY_FIELDS:
        is_invalid = is_not_true(value.isin(list(known.get(name, ()))))
    else:
        is_invalid = value.isNull()
    if name in HISTORY_FIELDS:
        return when(
            col("body")[name].isNotNull() & is_invalid, _error_struct(name, "invalid")
        )
    error = when(~array_contains("keys", name), _error_struct(name, "missing")).when(
        is_invalid, _error_struct(name, "invalid")
    )
    return when(_is_claim_request(), error) if name in CLAIM_FIELDS else error


def parse_request_body(requests_df: DataFrame) -> DataFrame:
    """Parse `request_body` and add its typed fields, its `keys` and a `body` struct, which is null if malformed."""
    body = decode_strict_object(col("request_body"), _body_schema(quoted_numbers=True))
    fields = {
        "keys": json_object_keys("request_body"),
        **_parse_field_values(col("body"), quoted_numbers=True),
    }
    return requests_df.select("*", pushdown_barrier(body).alias("body")).select(
        "*", *alias_columns(fields)
    )


def validate_requests(requests_df: DataFrame, known: KnownValues) -> DataFrame:
    """Deduplicate and validate requests, adding typed fields and an `errors` array that is empty for valid rows."""
    # Duplicate deliveries of a request are identical in every column.
    parsed_df = parse_request_body(requests_df.distinct())
    allowed_keys = lookup(
        col("model"), {key: request_fields(spec) for key, spec in MODELS.items()}
    )
    key_errors = transform(
        array_except("keys", allowed_keys),
        lambda key: _error_struct(key, "unknown_field"),
    )
    field_errors = array_compact(
        array(*[_field_error(name, known) for name in REQUEST_FIELDS])
    )
    errors = (
        when(
            is_not_true(col("model").isin(*MODELS)),
            array(_error_struct("model", "invalid")),
        )
        .when(isnull("body"), array(_error_struct("body", "malformed")))
        .otherwise(concat(field_errors, key_errors))
    )
    return parsed_df.select(
        *requests_df.columns, *REQUEST_FIELDS, pushdown_barrier(errors).alias("errors")
    )


def get_valid_requests(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(size("errors") == 0).drop("errors")


def get_invalid_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their raw bodies."""
    return validated_df.filter(size("errors") > 0).drop(*REQUEST_FIELDS)


def serialize_payload() -> Column:
    """Serialize a valid request's fields to JSON for logging. Monitors parse strictly and would skip quoted numbers."""
    fields = {name: col(name) for name in REQUEST_FIELDS} | {
        "chronic_flag": col("chronic_flag") == 1
    }
    return to_json(struct(*alias_columns(fields)))


def missing_history_fields() -> Column:
    """Return the names of the history fields that are missing or null in a request."""
    return names_where({name: isnull(name) for name in HISTORY_FIELDS})


def with_default_history(requests_df: DataFrame) -> DataFrame:
    """Apply defaults to missing history fields and list them in `defaults_applied`.

    A missing `prior_rejection_rate` is derived from the rejection and visit counts.
    """
    filled_cols = {
        name: coalesce(name, lit(field.default))
        for name, field in HISTORY_FIELDS.items()
    }
    prior_visits = filled_cols["prior_visit_count"]
    derived_rate = when(
        prior_visits > 0, filled_cols["prior_rejection_count"] / prior_visits
    )
    filled_cols["prior_rejection_rate"] = coalesce("prior_rejection_rate", derived_rate)
    return requests_df.withColumn(
        "defaults_applied", missing_history_fields()
    ).withColumns(filled_cols)


def derive_model_inputs(requests_df: DataFrame) -> DataFrame:
    """Replace request fields with model inputs. History fields must already be filled.

    `requests_df` must have a `model` column. Inputs restricted to the claim model are null for other models.
    """
    inputs = {name: col(name) for name in REQUEST_FIELDS}
    inputs |= {name: when(_is_claim_request(), col(name)) for name in CLAIM_FIELDS}
    inputs |= {
        "age_band": age_band(inputs["age"]),
        "los_at_floor": is_at_floor(inputs["length_of_stay_hours"], STAY_FLOOR),
        **billed_fields(inputs["billed_amount"]),
        **first_visit_fields(inputs["prior_visit_count"]),
        **calendar_fields(inputs["visit_date"]),
    }
    return requests_df.select(
        *[name for name in requests_df.columns if name not in REQUEST_FIELDS],
        *[inputs[name].cast("double").alias(name) for name in CLAIM_OUTCOME.numeric],
        *[inputs[name].alias(name) for name in CLAIM_OUTCOME.categorical],
    )


def assemble_inputs(requests_df: DataFrame) -> DataFrame:
    """Apply history defaults to request fields, then derive the model inputs."""
    return derive_model_inputs(with_default_history(requests_df))


def reconstruct_requests(log_df: DataFrame) -> DataFrame:
    """Rebuild deduplicated requests from a prediction log, in their pre-scoring schema and including `visit_id`."""
    renamed_cols = (
        col("ts").alias("received_at"),
        col("request_payload").alias("request_body"),
    )
    return first_writes(log_df).select(
        "request_id", "model", "client_host", "visit_id", *renamed_cols
    )


def extract_payload_inputs(
    log_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Rebuild the model inputs of logged predictions. `passthrough_cols` must include `model`."""
    return assemble_inputs(parse_payload_fields(log_df, passthrough_cols)).drop(
        "defaults_applied"
    )


def request_body(spec: ModelSpec) -> Column:
    """Serialize a feature frame row as a JSON request body for this model."""
    return to_json(struct(*request_fields(spec)), {"ignoreNullFields": "false"})
