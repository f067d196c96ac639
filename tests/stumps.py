"""A hand-built decision stump model that splits on only a subset of its features."""

from __future__ import annotations

from dataclasses import replace

from careledger.domain import CLAIM_OUTCOME
from careledger.models.classifier import Classifier
from careledger.models.encoding import Encoding, CategoricalEncoder, NumericEncoder
from careledger.models.scorers import BoostedScore, Split, Tree

LARGE_AMOUNT = Split(1, threshold=5.0)
WARD_B = Split(3, level=1)


def make_stump_model(*splits: Split | None) -> Classifier:
    """Build a classifier with one stump per class, scoring 1 for the right branch and 0 otherwise."""
    spec = replace(
        CLAIM_OUTCOME, numeric=("age", "amount"), categorical=("city", "ward")
    )
    numeric_encoders = [NumericEncoder(name, 0.0, 0.0, 1.0) for name in spec.numeric]
    categorical_encoders = [
        CategoricalEncoder(name, ["a", "b"], False) for name in spec.categorical
    ]
    scorers = [
        BoostedScore([Tree([split, *[None] * 6], [0.0] * 4 + [1.0] * 4)])
        for split in splits
    ]
    return Classifier(
        spec, Encoding(numeric_encoders, categorical_encoders, ""), "gbm", scorers
    )
