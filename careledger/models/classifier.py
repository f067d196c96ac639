"""A fitted classifier: model spec, feature encoding, per-class scorers and probability calibration."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    element_at,
    exp,
    lit,
    when,
)

from careledger.domain import ModelSpec
from careledger.models.calibration import Sigmoid, calibrate_scores, fit_sigmoids
from careledger.models.encoding import Encoding
from careledger.models.learners import LEARNERS, EncodedTrainingSet
from careledger.models.scorers import (
    BoostedScore,
    ClassScore,
    class_margins,
    score_from_document,
)


@dataclass(frozen=True)
class Classifier:
    spec: ModelSpec
    encoding: Encoding
    estimator: str
    scores: list[ClassScore]
    sigmoids: list[Sigmoid] | None = None

    @classmethod
    def fit(cls, training: EncodedTrainingSet, estimator: str) -> Classifier:
        """Fit `majority`, `logreg` or `gbm`, without calibration."""
        return cls(
            training.spec, training.encoding, estimator, LEARNERS[estimator](training)
        )

    def calibrate(self, validation_df: DataFrame) -> Classifier:
        scored_df = self.with_margins(validation_df, "margins")
        return replace(
            self,
            sigmoids=fit_sigmoids(
                scored_df, "margins", self.spec.label, self.spec.classes
            ),
        )

    def narrowed(self, scores: list[ClassScore]) -> tuple[Encoding, list[ClassScore]]:
        """Return the encoding pruned to the features that `scores` use, and the scorers reindexed to match.

        Trees tend to split on few features, so the rest need not be read or sent to Python. At least one feature is
        always retained, because it determines the row count.
        """
        if not all(isinstance(score, BoostedScore) for score in scores):
            return self.encoding, scores
        used = sorted(set().union(*(score.inputs() for score in scores))) or [0]
        names = self.encoding.inputs
        num_numeric = len(self.encoding.numbers)
        numeric = [names[i] for i in used if i < num_numeric]
        categorical = [names[i] for i in used if i >= num_numeric]
        return self.encoding.restricted_to(numeric, categorical), [
            score.on_inputs(used) for score in scores
        ]

    def with_margins(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array column containing the raw score of each class.

        Extreme feature values can overflow a linear score. To keep probabilities defined, the score is clamped to
        the finite range, or set to 0 if it overflows in both directions.
        """
        encoding, scores = self.narrowed(self.scores)
        return encoding.with_computed(df, output_col, partial(class_margins, scores))

    def label(self, margins: Column) -> Column:
        """Return the class with the highest raw score, breaking ties by class order.

        Calibration restores the true base rates, so the most probable calibrated class would almost always be the
        majority class. The label therefore comes from the uncalibrated, class-balanced model.
        """
        max_position = array_position(margins, array_max(margins)).cast("int")
        return element_at(lit(list(self.spec.classes)), max_position)

    def probabilities(self, margins: Column) -> Column:
        """Return calibrated probabilities, or the estimator's raw probabilities if the model is uncalibrated."""
        if self.sigmoids or self.estimator == "gbm":
            return calibrate_scores(
                margins, self.sigmoids or [Sigmoid()] * len(self.scores)
            )
        exp_margins = [
            exp(margins[index] - array_max(margins))
            for index in range(len(self.scores))
        ]
        return array(*[exp_margin / sum(exp_margins) for exp_margin in exp_margins])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_class`, `probabilities` in class order, and `p_costly`."""
        margins = col("_margins")
        return (
            self.with_margins(df, "_margins")
            .withColumns(
                {
                    "predicted_class": self.label(margins),
                    "probabilities": self.probabilities(margins),
                }
            )
            .withColumn("p_costly", col("probabilities")[self.spec.costly_index])
            .drop("codes", "_margins")
        )

    def outcomes(self, df: DataFrame) -> DataFrame:
        """Score a feature DataFrame and add the `model` and `actual_class` columns needed for evaluation."""
        return self.predict(df).withColumns(
            {"model": lit(self.spec.key), "actual_class": col(self.spec.label)}
        )

    def to_document(self) -> dict:
        return asdict(self)

    @classmethod
    def from_document(cls, document: dict) -> Classifier:
        spec = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in document["spec"].items()
        }
        return cls(
            ModelSpec(**spec),
            Encoding.from_document(document["encoding"]),
            document["estimator"],
            [score_from_document(score) for score in document["scores"]],
            document["sigmoids"]
            and [Sigmoid(**sigmoid) for sigmoid in document["sigmoids"]],
        )


def probability_columns(
    spec: ModelSpec, condition: Column | None = None
) -> list[Column]:
    """Expand `probabilities` into `prob_<class>` columns, which are null where the optional `condition` is not met."""
    probabilities = (
        col("probabilities")
        if condition is None
        else when(condition, col("probabilities"))
    )
    return [
        probabilities[index].alias(f"prob_{name.lower()}")
        for index, name in enumerate(spec.classes)
    ]
