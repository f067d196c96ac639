"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) turn a Gaussian kernel into a linear model of fixed size. Each
partition computes partial sums of the normal equations, so the model trains on every labelled row and only one
small system is solved on the driver. The calibration is fitted on exact leave-one-out scores, which ridge regression
gives in closed form, so it needs no separate calibration set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, count, stddev_pop

from careledger.domain import SEED
from careledger.llm.arrays import to_list_array
from careledger.llm.corpus import limit_arrow_batch_size, store
from careledger.llm.text_statistics import STATISTICS, as_matrix, text_statistics

ACCEPTANCE_THRESHOLD = 0.3

# Floor the scale so that a statistic with near-zero variance in the training set does not dominate kernel distances.
_MIN_FEATURE_SCALE = 0.05
_CALIBRATION_STEPS = 200


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features whose dot product approximates a Gaussian kernel on standardized statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        centre: np.ndarray,
        scale: np.ndarray,
        num_features: int,
        bandwidth: float,
        seed: int,
    ) -> FourierMap:
        directions = np.random.default_rng(seed).standard_normal(
            (len(STATISTICS), num_features // 2)
        )
        return cls(
            centre,
            directions / (bandwidth * np.maximum(scale, _MIN_FEATURE_SCALE))[:, None],
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` with the positive label rate as intercept, and a calibration curve from `knots` to `levels`."""

    features: FourierMap
    base_rate: float
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the calibrated probability that a text is high quality. A text without words scores 0.

        An out-of-distribution text scores near the base rate, so the model only detects the kinds of low-quality
        text that appear in the training set.
        """

        def predict_batch(batch: pa.Array) -> pa.Array:
            matrix = as_matrix(batch)
            calibrated = np.interp(
                self.base_rate + self.features(matrix) @ self.weights,
                self.knots,
                self.levels,
            )
            return pa.array(np.where(matrix.any(axis=1), calibrated.round(9), 0.0))

        return arrow_udf(predict_batch, "double")(statistics)


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id` and `statistics`, so that fitting and scoring read the texts only once."""
    return store(
        limit_arrow_batch_size(documents).select(
            "doc_id", text_statistics().alias("statistics")
        ),
        "text-statistics",
    )


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierMap, base_rate: float
) -> np.ndarray:
    """Return the augmented Gram matrix [X^T X | X^T y] for features X and centred labels y."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            features = feature_map(as_matrix(batch["statistics"]))
            products = features.T @ np.column_stack(
                [features, batch["label"].to_numpy() - base_rate]
            )
            sums = products if sums is None else sums + products
        if sums is not None:
            yield pa.record_batch(
                {"row": np.arange(len(sums)), "sums": to_list_array(sums, np.float64)}
            )

    partial_sums = examples.mapInArrow(sum_partition, "row long, sums array<double>")
    rows = dict(
        partial_sums.groupBy("row")
        .agg(Summarizer.sum(array_to_vector(col("sums"))))
        .collect()
    )
    return np.array([rows[i].toArray() for i in range(len(rows))])


def _compute_leave_one_out_scores(
    examples: DataFrame,
    feature_map: FourierMap,
    base_rate: float,
    weights: np.ndarray,
    inverse_gram: np.ndarray,
) -> DataFrame:
    """Return each example's `label` and the `score` that it would get from a model fitted without it."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = feature_map(as_matrix(batch["statistics"]))
            label = batch["label"].to_numpy()
            leverage = (features @ inverse_gram * features).sum(axis=1)
            residual = label - base_rate - features @ weights
            yield pa.record_batch(
                {
                    "label": label,
                    "score": np.clip(label - residual / (1 - leverage), -1, 2),
                }
            )

    return examples.mapInArrow(score_partition, "label double, score double")


def fit_isotonic_curve(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on (score sum, label sum, row count) bins in ascending score order.

    Returns the mean score and the mean label of each pool.
    """
    pools: list[np.ndarray] = []
    for pool in np.array(bins, float):
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, label_sums, counts = np.array(pools).T
    return score_sums / counts, label_sums / counts


def fit_quality_model(
    document_stats: DataFrame,
    labels: DataFrame,
    num_features: int = 512,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = SEED,
) -> QualityModel:
    """Fit a model that predicts `labels.quality` (0 or 1) from the output of `compute_document_statistics`.

    Null ids and null labels are ignored, and multiple labels for one id are averaged. If there are no labelled
    rows, every text with at least one word scores 0.5.
    """
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("label"))
        .dropna()
    )
    examples = document_stats.join(store(mean_labels, "labels"), "doc_id").select(
        "statistics", "label"
    )
    examples = store(examples, "quality-examples")
    stat_columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    base_rate, means, stddevs = examples.agg(
        avg("label"),
        array(*map(avg, stat_columns)),
        array(*map(stddev_pop, stat_columns)),
    ).first()
    if base_rate is None:
        fallback_map = FourierMap.draw(
            np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), 2, bandwidth, seed
        )
        return QualityModel(
            fallback_map, 0.5, np.zeros(2), np.array([0.5]), np.array([0.5])
        )

    feature_map = FourierMap.draw(
        np.array(means), np.array(stddevs), num_features, bandwidth, seed
    )
    equations = _build_normal_equations(examples, feature_map, base_rate)
    # Invert by eigendecomposition: some OpenBLAS builds hang in threaded LU factorization after forking a JVM.
    inverse_gram = np.linalg.pinv(
        equations[:, :-1] + ridge * np.eye(len(equations)), hermitian=True
    )
    weights = inverse_gram @ equations[:, -1]
    bins = (
        _compute_leave_one_out_scores(
            examples, feature_map, base_rate, weights, inverse_gram
        )
        .groupBy(F.round(col("score") * _CALIBRATION_STEPS))
        .agg(F.sum("score"), F.sum("label"), count("*"))
    )
    return QualityModel(
        feature_map,
        base_rate,
        weights,
        *fit_isotonic_curve([row[1:] for row in sorted(bins.collect())]),
    )


def keep_good_documents(
    documents: DataFrame, model: QualityModel, min_score: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `min_score`, preserving all columns. No text is shuffled."""
    return limit_arrow_batch_size(documents).filter(
        model.score(text_statistics()) >= min_score
    )
