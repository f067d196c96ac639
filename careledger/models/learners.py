"""Training for regularized linear models and boosted trees, both with balanced class weights."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from careledger.domain import SEED, ModelSpec
from careledger.functions.draws import bernoulli_draw
from careledger.functions.lists import lookup
from careledger.models.batches import pack_batches, to_lists, unpack_batch
from careledger.models.boosting import (
    BINS,
    EARLY_STOP_TOLERANCE,
    EDGE_ROWS,
    LEARNING_RATE,
    MIN_LEAF_ROWS,
    fit_boosted_trees,
)
from careledger.models.encoding import Encoding, with_feature_vector
from careledger.models.linear import DesignSpec, fit_coefficients
from careledger.models.scorers import (
    NUM_INTERNAL_NODES,
    TREE_DEPTH,
    AdditiveScore,
    BoostedScore,
    Split,
    Tree,
)
from careledger.runtime import checkpoint, own_scratch_folder

# The linear fit minimizes LOSS_WEIGHT times the weighted log loss plus half the squared L2 norm of the coefficients.
LOSS_WEIGHT = 0.5
_ROTATED_LEVELS = 16

MAX_TREES = 400
EARLY_STOP_FRACTION = 0.15
_TREES_PER_CHECKPOINT = 20

# Training makes hundreds of passes, so tasks should be large enough to amortize scheduling overhead.
_MIN_TASK_ROWS = 40_000
_MAX_TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class EncodedTrainingSet:
    """Training data shared by all learners, stored as batches from `pack_batches`.

    Each record holds its encoded features, followed by its class index, a held-out flag for early stopping and a
    bin-edge sample flag. This training set uses only the features at `positions`.
    """

    spec: ModelSpec
    encoding: Encoding
    stored: DataFrame
    positions: list[int]
    class_sizes: dict[str, int]

    @classmethod
    def of(
        cls, train: DataFrame, spec: ModelSpec, encoding: Encoding
    ) -> EncodedTrainingSet:
        """Encode and checkpoint `train`. Sampling is keyed on ID, so fitted models do not depend on file layout."""
        encoding = encoding.restricted_to(spec.numeric, spec.categorical)
        labelled_df = train.filter(col(spec.label).isin(*spec.classes))
        class_sizes = dict(labelled_df.groupBy(spec.label).count().collect())
        num_rows = sum(class_sizes.values())
        num_cores = train.sparkSession.sparkContext.defaultParallelism
        tasks_per_core = math.ceil(num_rows / (num_cores * _MAX_TASK_ROWS))
        num_partitions = max(
            2, min(num_cores * tasks_per_core, math.ceil(num_rows / _MIN_TASK_ROWS))
        )
        extra_cols = (
            lookup(
                col(spec.label), {name: float(i) for i, name in enumerate(spec.classes)}
            ).alias("label"),
            bernoulli_draw("visit_id", EARLY_STOP_FRACTION, "early stopping").alias(
                "held_out"
            ),
            bernoulli_draw(
                "visit_id",
                EDGE_ROWS / max(num_rows * (1 - EARLY_STOP_FRACTION), 1),
                "bin edges",
            ).alias("drawn"),
        )
        batches_df = pack_batches(
            encoding.input_table(labelled_df, *extra_cols), encoding.encoder
        )
        return cls(
            spec,
            encoding,
            checkpoint(batches_df.repartition(num_partitions)),
            list(range(len(encoding.inputs))),
            class_sizes,
        )

    def restricted_to(self, spec: ModelSpec) -> EncodedTrainingSet:
        """Return a view of the same rows and labels, restricted to the features in `spec`."""
        encoding = self.encoding.restricted_to(spec.numeric, spec.categorical)
        positions = [
            self.positions[self.encoding.inputs.index(name)] for name in encoding.inputs
        ]
        return replace(self, spec=spec, encoding=encoding, positions=positions)

    @property
    def weights(self) -> np.ndarray:
        """Balanced class weights: the row weight for each class that gives all classes the same total weight."""
        mean_class_size = sum(self.class_sizes.values()) / len(self.spec.classes)
        return np.array(
            [
                mean_class_size / self.class_sizes.get(name, math.inf)
                for name in self.spec.classes
            ]
        )

    def _reader(self) -> Callable[[Sequence], tuple]:
        num_features = len(self.positions)
        # Slicing returns a view, which avoids copying the encoded features.
        positions = (
            slice(num_features)
            if self.positions == list(range(num_features))
            else self.positions
        )

        def read_batch(row: Sequence) -> tuple:
            matrix = unpack_batch(*row)
            return (
                matrix[positions],
                matrix[-3].astype(np.uint8),
                *matrix[-2:].astype(bool),
            )

        return read_batch

    def batches(self) -> RDD:
        """Return an RDD of (encoded features, class indices, held-out mask, bin-edge sample mask) batches."""
        return self.stored.rdd.map(self._reader())

    def vectors(self) -> DataFrame:
        """Return a DataFrame for Spark ML with `label`, `weight`, `held_out` and `features` columns."""
        read_batch, weights = self._reader(), self.weights

        def explode_batches(
            packed_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in packed_batches for row in zip(*batch.columns)):
                codes, labels, held_out, _ = read_batch(
                    [value.as_py() for value in row]
                )
                columns = [
                    to_lists(codes),
                    labels.astype(float),
                    weights[labels],
                    held_out,
                ]
                yield pa.record_batch(columns, ["codes", "label", "weight", "held_out"])

        df = self.stored.mapInArrow(
            explode_batches,
            "codes array<double>, label double, weight double, held_out boolean",
        )
        return with_feature_vector(
            df, len(self.encoding.numbers), self.encoding.level_sizes
        ).drop("codes")


def majority_class(class_sizes: dict[str, int]) -> str:
    """Return the most frequent class, breaking ties alphabetically."""
    return min(class_sizes, key=lambda name: (-class_sizes[name], name))


def fit_majority(training: EncodedTrainingSet) -> list[AdditiveScore]:
    majority_label = majority_class(training.class_sizes)
    return [
        AdditiveScore(float(name == majority_label), [], [])
        for name in training.spec.classes
    ]


def fit_linear(training: EncodedTrainingSet) -> list[AdditiveScore]:
    """Fit a multinomial logistic regression with unpenalized intercepts and unscaled one-hot features."""
    encoding = training.encoding
    design = DesignSpec(
        len(encoding.numbers), encoding.level_sizes, LOSS_WEIGHT * training.weights
    )
    coefficients = fit_coefficients(training.batches(), design, _ROTATED_LEVELS)
    return [
        _build_additive_score(encoding, float(row[-1]), row[:-1])
        for row in coefficients
    ]


def _build_additive_score(
    encoding: Encoding, intercept: float, coefficients: np.ndarray
) -> AdditiveScore:
    block_sizes = [
        len(encoding.numbers),
        *(encoder.size - 1 for encoder in encoding.levels),
    ]
    slopes, *blocks, _ = np.split(coefficients, np.cumsum(block_sizes))
    return AdditiveScore(
        intercept, slopes.tolist(), [[*block.tolist(), 0.0] for block in blocks]
    )


def fit_gbt_model(
    training: EncodedTrainingSet, class_index: int, max_trees: int = MAX_TREES
) -> GBTClassificationModel:
    """Fit the Spark ML equivalent of `fit_trees` for one class, for pipelines. Needs far more time and memory."""
    vectors_df = training.vectors()
    binary_label = (col("label") == class_index).cast("double").alias("label")
    return GBTClassifier(
        maxDepth=TREE_DEPTH,
        stepSize=LEARNING_RATE,
        maxIter=max_trees,
        minInstancesPerNode=MIN_LEAF_ROWS,
        maxBins=BINS,
        weightCol="weight",
        validationIndicatorCol="held_out",
        validationTol=EARLY_STOP_TOLERANCE,
        checkpointInterval=_TREES_PER_CHECKPOINT,
        seed=SEED,
    ).fit(vectors_df.select("features", binary_label, "weight", "held_out"))


def _build_tree(
    nodes: dict[int, Row], weight: float, slots: list[tuple[int, int | None]]
) -> Tree:
    """Build a tree from saved nodes keyed by ID. `slots` maps each vector slot to its feature index and level code."""
    splits: list[Split | None] = [None] * NUM_INTERNAL_NODES
    leaves = [0.0] * (NUM_INTERNAL_NODES + 1)
    stack = [(0, nodes[0])]
    while stack:
        position, node = stack.pop()
        if node.leftChild < 0:
            while position < NUM_INTERNAL_NODES:
                position = 2 * position + 1
            leaves[position - NUM_INTERNAL_NODES] = weight * node.prediction
            continue
        (index, level), (left_value,) = (
            slots[node.split.featureIndex],
            node.split.leftCategoriesOrThreshold,
        )
        splits[position] = (
            Split(index, threshold=left_value)
            if level is None
            else Split(index, level=level)
        )
        left = nodes[node.leftChild]
        right = nodes[node.rightChild]
        if level is not None and left_value == 1:
            left, right = right, left
        stack += [(2 * position + 1, left), (2 * position + 2, right)]
    return Tree(splits, leaves)


def extract_boosted_score(
    model: GBTClassificationModel, training: EncodedTrainingSet
) -> BoostedScore:
    """Extract a fitted model's trees from its saved node table. Spark ML's margin is half the log-odds."""
    spark = training.stored.sparkSession
    encoding = training.encoding
    nodes_by_tree: list[dict[int, Row]] = [{} for _ in model.treeWeights]
    with own_scratch_folder(spark, "booster") as folder:
        model.save(folder)
        for tree_id, node in (
            spark.read.parquet(f"{folder}/data").select("treeID", "nodeData").collect()
        ):
            nodes_by_tree[tree_id][node.id] = node
    feature_indices = {name: index for index, name in enumerate(encoding.inputs)}
    slots = [(feature_indices[name], level) for name, level in encoding.slots]
    return BoostedScore(
        [
            _build_tree(nodes, 2 * weight, slots)
            for nodes, weight in zip(nodes_by_tree, model.treeWeights)
        ]
    )


def fit_tree_variants(
    training: EncodedTrainingSet, specs: Sequence[ModelSpec], max_trees: int = MAX_TREES
) -> list[list[BoostedScore]]:
    """Fit boosted trees as in `fit_trees` for several feature subsets, sharing the passes over the data."""
    encoding = training.encoding
    subsets = [
        list(map(encoding.inputs.index, (*spec.numeric, *spec.categorical)))
        for spec in specs
    ]
    models = fit_boosted_trees(
        training.batches(),
        len(encoding.numbers),
        encoding.level_sizes,
        training.weights,
        max_trees,
        subsets,
    )

    def reindex_features(tree: Tree, subset: list[int]) -> Tree:
        return Tree(
            [
                split and replace(split, input=subset.index(split.input))
                for split in tree.splits
            ],
            tree.leaves,
        )

    return [
        [
            BoostedScore([reindex_features(tree, subset) for tree in score.trees])
            for score in scores
        ]
        for scores, subset in zip(models, subsets)
    ]


def fit_trees(
    training: EncodedTrainingSet, max_trees: int = MAX_TREES
) -> list[BoostedScore]:
    """Fit one-vs-rest boosted trees, stopping early when the held-out loss no longer improves."""
    return fit_tree_variants(training, [training.spec], max_trees)[0]


LEARNERS = {"majority": fit_majority, "logreg": fit_linear, "gbm": fit_trees}
