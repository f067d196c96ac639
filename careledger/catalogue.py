"""Feature catalogue: when each candidate field becomes available and which models may use it.

The risk model predicts at admission and the claim model just before claim submission. A field that only
becomes available later would cause target leakage in training and be missing at scoring time.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from careledger.domain import CLAIM_OUTCOME, MODELS, VISIT_RISK, ModelSpec

FEATURE_SPEC_VERSION = 2


class LeakageError(ValueError):
    """Raised when a model input is not available at prediction time."""


class FieldAvailability(Enum):
    FROM_HISTORY = "from visits dated strictly before this one"
    AT_ADMISSION = "when the patient is admitted"
    BEFORE_SUBMISSION = "after treatment, before the claim is submitted"
    AFTER_DECISION = "only after the insurer has decided"
    UNTRUSTED = "never usable: the date does not order events reliably"


_ALLOWED_AVAILABILITY = {
    VISIT_RISK.key: {FieldAvailability.FROM_HISTORY, FieldAvailability.AT_ADMISSION},
    CLAIM_OUTCOME.key: {
        FieldAvailability.FROM_HISTORY,
        FieldAvailability.AT_ADMISSION,
        FieldAvailability.BEFORE_SUBMISSION,
    },
}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    definition: str
    known: FieldAvailability

    def verdict(self, spec: ModelSpec) -> str:
        if self.name == spec.target:
            return "target"
        return "allow" if self.known in _ALLOWED_AVAILABILITY[spec.key] else "exclude"


_DEFINITIONS = {
    FieldAvailability.FROM_HISTORY: (
        ("prior_visit_count", "int", "How often the patient came before"),
        ("prior_high_risk_count", "int", "How many of those visits were scored High"),
        ("prior_rejection_count", "int", "How many of their claims were rejected"),
        (
            "prior_rejection_rate",
            "float",
            "Rejected share of those visits; null without any",
        ),
        (
            "days_since_last_visit",
            "int",
            "Days back to the patient's latest visit; null without one",
        ),
        ("is_first_visit", "bool", "The patient has no history"),
        ("has_prior_visit", "bool", "The patient has a history"),
        ("doctor_load_30d", "int", "Visits that the doctor attended 1 to 30 days ago"),
        ("provider_prior_claim_count", "int", "Claims sent to the same insurer so far"),
        (
            "provider_prior_rejection_rate",
            "float",
            "Rejected share of those claims; null without any",
        ),
    ),
    FieldAvailability.AT_ADMISSION: (
        ("department", "category", "Where the patient is treated"),
        ("visit_type", "category", "Emergency, outpatient or intensive care"),
        ("doctor_id", "category", "Who attends; too many levels to be a model input"),
        ("age", "int", "Years"),
        ("age_band", "category", "Age in five bands, cut at 18, 35, 50 and 65"),
        ("gender", "category", "As registered; watched for fairness"),
        ("city", "category", "Where the patient lives"),
        ("chronic_flag", "int", "1 with a chronic condition"),
        ("insurance_provider", "category", "Who will receive the claim"),
        ("visit_month", "category", "Year and month of the visit"),
        ("month", "int", "1 for January"),
        ("day_of_week", "int", "0 for Monday"),
        ("day_name", "category", "The weekday in English"),
        ("is_weekend", "bool", "Saturday or Sunday"),
        ("week_of_year", "int", "ISO week"),
        ("quarter", "int", "Quarter of the calendar year"),
        ("day_of_year", "int", "1 for the first of January"),
    ),
    FieldAvailability.BEFORE_SUBMISSION: (
        ("risk_score", "category", "The clinical assessment of the visit"),
        ("length_of_stay_hours", "float", "Hours until discharge"),
        (
            "los_at_floor",
            "bool",
            "The stay was recorded as the minimum of half an hour",
        ),
        ("billed_amount", "float", "What the claim asks for"),
        ("log_billed_amount", "float", "Natural logarithm of 1 plus that amount"),
        (
            "billed_band",
            "category",
            "The amount in four bands, cut at 5,000, 15,000 and 30,000",
        ),
        ("billed_at_floor", "bool", "The amount is the minimum charge of 500"),
    ),
    FieldAvailability.AFTER_DECISION: (
        ("claim_status", "category", "The insurer's decision"),
        ("approved_amount", "float", "What the insurer granted"),
        ("payment_days", "float", "How long payment took"),
        ("collected_amount", "float", "The approval of a paid claim"),
        ("leakage_amount", "float", "The part of a decided claim that was not granted"),
        ("pending_amount", "float", "The bill of an undecided claim"),
    ),
    FieldAvailability.UNTRUSTED: (
        ("billing_date", "date", "Often earlier than the visit it bills"),
        ("billing_lag_days", "int", "Billing date minus visit date"),
        ("registration_date", "date", "Often later than the patient's first visit"),
    ),
}

CATALOGUE = tuple(
    Field(*entry, availability)
    for availability, entries in _DEFINITIONS.items()
    for entry in entries
)


def allowed_features(spec: ModelSpec) -> tuple[str, ...]:
    return tuple(field.name for field in CATALOGUE if field.verdict(spec) == "allow")


def require_no_leakage(*specs: ModelSpec) -> None:
    """Raise `LeakageError` unless the catalogue allows every model input. Unlisted fields count as leakage."""
    for spec in specs:
        leaky_features = sorted(set(spec.inputs).difference(allowed_features(spec)))
        if leaky_features:
            raise LeakageError(
                f"model {spec.key} must not see: {', '.join(leaky_features)}"
            )


def catalogue_document() -> dict:
    """Return the catalogue as a serializable dict to store alongside the feature frame."""
    return {
        "feature_spec_version": FEATURE_SPEC_VERSION,
        "grain": "one row per visit",
        "temporal_key": "visit_date",
        "targets": {key: spec.target for key, spec in MODELS.items()},
        "features": [
            {
                "name": field.name,
                "kind": field.kind,
                "definition": field.definition,
                "as_of_rule": field.known.value,
                "verdicts": {key: field.verdict(spec) for key, spec in MODELS.items()},
                "input_of": [
                    key for key, spec in MODELS.items() if field.name in spec.inputs
                ],
            }
            for field in CATALOGUE
        ],
    }
