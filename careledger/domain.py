"""Domain constants and model specs: class labels, value floors, model inputs and claim review costs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

KnownValues = Mapping[str, Sequence[str]]
"""The category values that validation accepts, by field name."""

# Allowed values enforced by the typed tables.
GENDERS = ("M", "F")
VISIT_TYPES = ("ER", "OPD", "ICU")
RISK_SCORES = ("Low", "Medium", "High")
CLAIM_STATUSES = ("Paid", "Pending", "Rejected")
MAX_AGE = 120

# Minimum length of stay and billed amount in the source systems; smaller values are clipped to these floors.
STAY_FLOOR = Decimal("0.5")
BILLED_FLOOR = Decimal("500")

# Cost-benefit parameters for pre-submission claim review.
REVIEW_COST = 1500
RECOVERY_RATE = Decimal("0.4")
DEFAULT_THRESHOLD_PCT = 19
DEFAULT_THRESHOLD = DEFAULT_THRESHOLD_PCT / 100
DAYS_PER_MONTH = 30.44

PROTECTED_GROUPS = ("gender", "age_band", "city", "insurance_provider")

SEED = 42


@dataclass(frozen=True)
class ModelSpec:
    """A classifier's target, class labels and input features."""

    key: str
    target: str
    classes: tuple[str, ...]
    costly: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    @property
    def label(self) -> str:
        """Name of the ground-truth label column in the feature frame."""
        return f"target_{self.target}"

    @property
    def costly_index(self) -> int:
        return self.classes.index(self.costly)


VISIT_RISK = ModelSpec(
    key="A",
    target="risk_score",
    classes=RISK_SCORES,
    costly="High",
    numeric=(
        "prior_visit_count",
        "prior_high_risk_count",
        "prior_rejection_count",
        "days_since_last_visit",
        "prior_rejection_rate",
        "age",
        "chronic_flag",
        "doctor_load_30d",
        "provider_prior_claim_count",
        "provider_prior_rejection_rate",
        "month",
        "day_of_week",
        "week_of_year",
    ),
    categorical=(
        "is_first_visit",
        "has_prior_visit",
        "department",
        "visit_type",
        "age_band",
        "gender",
        "city",
        "insurance_provider",
        "is_weekend",
    ),
)

CLAIM_OUTCOME = ModelSpec(
    key="B",
    target="claim_status",
    classes=CLAIM_STATUSES,
    costly="Rejected",
    numeric=(
        *VISIT_RISK.numeric,
        "length_of_stay_hours",
        "billed_amount",
        "log_billed_amount",
    ),
    categorical=(
        *VISIT_RISK.categorical,
        "los_at_floor",
        "risk_score",
        "billed_band",
        "billed_at_floor",
    ),
)

MODELS = {spec.key: spec for spec in (VISIT_RISK, CLAIM_OUTCOME)}

CLAIM_ONLY_INPUTS = tuple(
    name for name in CLAIM_OUTCOME.inputs if name not in VISIT_RISK.inputs
)
