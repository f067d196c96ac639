"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each set has one path of MinHash values per tree. Sorting the paths flattens the tree: sets with a common prefix
(a bucket) are contiguous, and a set's nearest neighbours share the longest prefix with it. The paths are range
partitioned evenly to avoid skew, so a bucket that holds a third of all sets is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    lit,
    row_number,
    substring,
)

from careledger.domain import SEED
from careledger.llm.corpus import store

_SYMBOL = np.dtype(np.uint16)
_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters and MinHash signature computation.

    Two sets of similarity s share no bucket with probability (1 - s^min_depth)^trees. By default that is one in
    14,000 at s = 0.8 and under one in a million at 0.85. A bucket with more than `leaf_size` sets is oversized
    (`crowded`) and is split on longer prefixes; each set in it keeps only its top `best_neighbours` candidates.
    """

    trees: int = 24
    min_depth: int = 5
    max_depth: int = 10
    leaf_size: int = 8
    best_neighbours: int = 2
    seed: int = SEED

    @cached_property
    def _permutations(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                0, 2**32, self.trees * self.max_depth, np.uint32
            )
            | 1
        )

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the MinHash signature of a shingle set: its paths in all trees, concatenated."""
        min_hashes = np.full_like(self._permutations, 2**32 - 1)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            batch = shingles[start : start + _SHINGLES_PER_BATCH].astype(np.uint32)
            np.minimum(
                min_hashes,
                (batch[:, None] * self._permutations).min(axis=0),
                out=min_hashes,
            )
        return min_hashes.astype(_SYMBOL).tobytes()


def _scan_sorted_paths(
    rows: pa.RecordBatch, forest: LshForest
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs from a batch of sorted paths, and mark sets in oversized buckets as unresolved."""
    paths = np.frombuffer(b"".join(rows["path"].to_pylist()), _SYMBOL).reshape(
        rows.num_rows, -1
    )
    # The first symbol is the tree index, so paths from different trees have a common prefix depth of -1.
    adjacent_depths = (paths[1:] == paths[:-1]).cumprod(axis=1).sum(axis=1) - 1
    padded = np.pad(adjacent_depths, forest.leaf_size, constant_values=-1)
    overflow_depths = sliding_window_view(padded, forest.leaf_size).min(axis=1)
    leaf_depths = np.maximum(
        sliding_window_view(overflow_depths, forest.leaf_size + 1).max(axis=1) + 1,
        forest.min_depth,
    )
    is_oversized = leaf_depths > forest.min_depth
    yield _build_unresolved_batch(rows["node"].filter(is_oversized))
    pair_depths = adjacent_depths
    for offset in range(1, min(forest.leaf_size + 1, rows.num_rows)):
        left = np.flatnonzero(
            pair_depths >= (forest.min_depth if offset == 1 else leaf_depths[:-offset])
        )
        yield _build_candidate_batch(
            rows["node"].take(left),
            rows["node"].take(left + offset),
            pair_depths[left],
            is_oversized[left],
        )
        pair_depths = np.minimum(pair_depths[:-1], adjacent_depths[offset:])


def _build_candidate_batch(
    nodes: pa.Array, neighbours: pa.Array, depths: np.ndarray, is_oversized: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "node": nodes,
            "other": neighbours,
            "depth": depths.astype(np.int32),
            "crowded": is_oversized,
        }
    )


def _build_unresolved_batch(nodes: pa.Array) -> pa.RecordBatch:
    """Build self-pairs that mark sets as unresolved, meaning they may have neighbours beyond those reported."""
    return _build_candidate_batch(
        nodes, nodes, np.zeros(len(nodes)), np.ones(len(nodes), bool)
    )


def _scan_partition(
    batches: Iterator[pa.RecordBatch], forest: LshForest
) -> Iterator[pa.RecordBatch]:
    """Scan a partition of sorted paths in batches that overlap by `leaf_size` rows.

    Sets at either partition boundary are marked unresolved, because their bucket may continue in another partition.
    """
    overlap, rows_seen = [], 0
    for batch in filter(len, batches):
        yield _build_unresolved_batch(
            batch["node"][: max(forest.leaf_size - rows_seen, 0)]
        )
        rows = pa.concat_batches([*overlap, batch])
        yield from _scan_sorted_paths(rows, forest)
        overlap = [rows[-forest.leaf_size :]]
        rows_seen = rows_seen + batch.num_rows
    for rows in overlap:
        yield _build_unresolved_batch(rows["node"])


def search_forest(
    signatures: DataFrame, forest: LshForest
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs (`node`, `other`) and unresolved nodes, given `node` and `signature` columns.

    Any two sets that share a bucket are either a candidate pair or both unresolved.
    """
    path_width = forest.max_depth * _SYMBOL.itemsize
    paths = [
        concat(
            lit(_SYMBOL.type(tree).tobytes()),
            substring("signature", tree * path_width + 1, path_width),
        )
        for tree in range(forest.trees)
    ]
    node_paths = signatures.select("node", explode(array(*paths)).alias("path"))
    sorted_paths = node_paths.repartitionByRange("path", "node").sortWithinPartitions(
        "path", "node"
    )
    node_type = signatures.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, other {node_type}, depth int, crowded boolean"
    pairs = store(
        sorted_paths.mapInArrow(
            lambda batches: _scan_partition(batches, forest), schema
        ),
        "forest",
    )

    is_self_pair = col("node") == col("other")
    overflow_pairs = pairs.filter(~is_self_pair & col("crowded"))
    symmetric_pairs = overflow_pairs.select("node", "other", "depth").union(
        overflow_pairs.select("other", "node", "depth")
    )
    rank_window = Window.partitionBy("node").orderBy(
        desc("longest"), desc("total"), "other"
    )
    top_pairs = (
        symmetric_pairs.groupBy("node", "other")
        .agg(F.max("depth").alias("longest"), F.sum("depth").alias("total"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= forest.best_neighbours)
    )
    candidates = (
        pairs.filter(~col("crowded"))
        .select("node", "other")
        .unionByName(top_pairs.select("node", "other"))
    )
    return candidates, pairs.filter(is_self_pair).select("node").distinct()
