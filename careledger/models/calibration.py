"""Platt scaling: one sigmoid per class turns scores into probabilities that match observed frequencies."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
)

from careledger.runtime import checkpoint, run_in_parallel

# Keeps every sigmoid output positive, to avoid division by zero when normalizing.
_MIN_LOG_ODDS = -700.0


@dataclass(frozen=True)
class Sigmoid:
    slope: float = 1.0
    intercept: float = 0.0

    def at(self, score: Column) -> Column:
        return 1 / (
            1 + exp(-greatest(score * self.slope + self.intercept, lit(_MIN_LOG_ODDS)))
        )


def calibrate_scores(scores: Column, sigmoids: Sequence[Sigmoid]) -> Column:
    """Apply each class's sigmoid to its score and normalize the results to sum to 1."""
    probabilities = [
        sigmoid.at(scores[index]) for index, sigmoid in enumerate(sigmoids)
    ]
    total = sum(probabilities)
    return array(*[probability / total for probability in probabilities])


def _fit_sigmoid(rows: DataFrame, index: int, class_name: str) -> Sigmoid:
    score = col("scores")[index]
    is_positive = col("actual_class") == class_name
    # Pre-aggregate so that each solver iteration reads one weighted row per distinct score.
    by_score = rows.groupBy(score.alias("score"))
    counts_df = checkpoint(
        by_score.agg(count("*").alias("n"), count_if(is_positive).alias("positives"))
    )
    totals = (coalesce(F.sum(name), lit(0)) for name in ("n", "positives"))
    num_rows, num_positives, has_variance = counts_df.agg(
        *totals, F.min("score") < F.max("score")
    ).first()
    # Smoothing the targets away from 0 and 1 keeps the coefficients finite even under perfect separation.
    pos_target = (num_positives + 1) / (num_positives + 2)
    neg_target = 1 / (num_rows - num_positives + 2)
    if not has_variance:
        mean = (
            (num_positives * pos_target + (num_rows - num_positives) * neg_target)
            / num_rows
            if num_rows
            else 0.5
        )
        return Sigmoid(0.0, math.log(mean / (1 - mean)))
    mean_target = neg_target + (pos_target - neg_target) * col("positives") / col("n")
    train_df = counts_df.select(
        array_to_vector(array("score")).alias("features"),
        mean_target.alias("label"),
        "n",
    )
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="n", maxIter=100, tol=1e-8
    ).fit(train_df)
    return Sigmoid(float(model.coefficients[0]), model.intercept)


def fit_sigmoids(
    rows: DataFrame, scores_col: str, label_col: str, classes: Sequence[str]
) -> list[Sigmoid]:
    """Fit one sigmoid per class by minimizing log loss.

    `scores_col` holds an array of scores in class order, and `label_col` holds the true class.
    """
    held_out_df = checkpoint(
        rows.select(
            col(scores_col).alias("scores"), col(label_col).alias("actual_class")
        )
    )
    fit_tasks = [
        partial(_fit_sigmoid, held_out_df, index, name)
        for index, name in enumerate(classes)
    ]
    return run_in_parallel(rows.sparkSession, *fit_tasks)
