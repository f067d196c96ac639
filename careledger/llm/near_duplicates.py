"""Near-duplicate detection: MinHash candidates from an LSH forest, verified against their full shingle sets.

Identical sets are deduplicated first, so each group of exact duplicates is indexed once. Only the sets that have a
candidate are ever materialized or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    explode,
    lit,
    size,
)

from careledger.llm import crowds
from careledger.llm.arrays import iter_values, to_list_array
from careledger.llm.components import connected_components, to_undirected_edges
from careledger.llm.corpus import (
    KEY_TYPE,
    key_documents,
    to_keyed_bytes,
    store,
    stored_as,
)
from careledger.llm.lsh_forest import LshForest, search_forest
from careledger.llm.shingles import parities, build_shingle_set, hash_words


def _compute_signatures(
    documents: DataFrame, shingle_words: int, forest: LshForest
) -> DataFrame:
    """Return each row's `key` with the `size`, 128-bit `digest` and MinHash `signature` of its shingle set."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sets = (
                build_shingle_set(hash_words(text), shingle_words)
                for text in iter_values(batch["text"])
            )
            rows = [
                (
                    len(shingles),
                    xxhash.xxh3_128_digest(shingles),
                    forest.signature(shingles),
                )
                for shingles in sets
            ]
            yield pa.record_batch(
                [batch["key"], *map(pa.array, zip(*rows))],
                ["key", "size", "digest", "signature"],
            )

    return to_keyed_bytes(documents).mapInArrow(
        compute_sketches, f"key {KEY_TYPE}, size long, digest binary, signature binary"
    )


def _build_shingle_sets(
    documents: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute `shingles`, `size` and `parities` for each `node` in `nodes`, preserving its `unsettled` flag."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [
                build_shingle_set(hash_words(text), shingle_words)
                for text in iter_values(batch["text"])
            ]
            columns = {
                "shingles": to_list_array(sets, np.int64),
                "parities": to_list_array([*map(parities, sets)], np.int64),
            }
            yield pa.record_batch(
                {"node": batch["node"], "unsettled": batch["unsettled"], **columns}
            )

    texts = (
        to_keyed_bytes(documents)
        .join(nodes.hint("shuffle_hash"), col("key") == col("node"))
        .drop("key")
    )
    shingle_sets = texts.mapInArrow(
        compute_shingles,
        f"node {KEY_TYPE}, unsettled boolean, shingles array<long>, parities array<long>",
    )
    return shingle_sets.dropDuplicates(["node"]).withColumn(
        "size", size("shingles").cast("long")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets `threshold`.

    The number of pairs grows with the corpus, so they use a shuffle hash join and are never broadcast.
    """
    left = shingle_sets.select("node", "size", "shingles")
    right = left.toDF("other", "other_size", "other_shingles")
    joined = left.join(pairs.hint("shuffle_hash"), "node").join(
        right.hint("merge"), "other"
    )
    overlap = size(array_intersect("shingles", "other_shingles"))
    return joined.filter(
        crowds.meets_jaccard_threshold(
            overlap, col("size") + col("other_size"), threshold
        )
    ).select("node", "other")


def _find_components(
    documents: DataFrame,
    signatures: DataFrame,
    threshold: Fraction,
    shingle_words: int,
    forest: LshForest,
) -> DataFrame:
    candidates, unresolved_nodes = search_forest(signatures, forest)
    candidates = store(to_undirected_edges(candidates), "candidates")
    candidate_nodes = candidates.select(
        explode(array("node", "other")).alias("node"), lit(False).alias("unsettled")
    )
    node_flags = candidate_nodes.union(unresolved_nodes.select("node", lit(True)))
    required_nodes = node_flags.groupBy("node").agg(
        F.max("unsettled").alias("unsettled")
    )
    shingle_sets = store(
        _build_shingle_sets(
            documents, store(required_nodes, "needed-sets"), shingle_words
        ),
        "shingle-sets",
    )
    prefix_index = store(
        crowds.explode_prefix_shingles(shingle_sets.filter("unsettled"), threshold),
        "rarest-shingles",
    )

    initial_pairs = store(
        to_undirected_edges(
            candidates.unionByName(crowds.find_centre_pairs(prefix_index, threshold))
        ),
        "candidates",
    )
    components = connected_components(
        _verify_pairs(initial_pairs, shingle_sets, threshold)
    )
    remaining_pairs = to_undirected_edges(
        crowds.find_cross_component_pairs(prefix_index, components, threshold)
    )
    remaining_pairs = store(
        remaining_pairs.join(initial_pairs, ["node", "other"], "left_anti"),
        "candidates",
    )
    cross_edges = store(
        _verify_pairs(remaining_pairs, shingle_sets.filter("unsettled"), threshold),
        "bridges",
    )
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(cross_edges.union(components))
    )


@stored_as("memberships")
def _assign_components(
    documents: DataFrame, similarity: float, shingle_words: int, forest: LshForest
) -> DataFrame:
    """Return each row's `key`, `size` and `component`, the smallest key in its connected component."""
    if not 0 < similarity <= 1:
        raise ValueError("similarity must lie above 0 and not above 1")
    sketches = store(_compute_signatures(documents, shingle_words, forest), "sketches")
    distinct_sets = (
        sketches.filter(col("size") > 0)
        .groupBy("digest", "signature")
        .agg(F.min("key").alias("node"))
    )
    distinct_sets = store(distinct_sets, "distinct-sets")
    components = _find_components(
        documents,
        distinct_sets,
        Fraction(similarity).limit_denominator(),
        shingle_words,
        forest,
    )
    digest_roots = distinct_sets.join(components, "node", "left").select(
        "digest", coalesce("component", "node").alias("root")
    )
    memberships = sketches.join(store(digest_roots, "classes"), "digest", "left")
    return memberships.select("key", "size", coalesce("root", "key").alias("component"))


def find_near_duplicates(
    documents: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and a `kept` flag per row.

    Two texts match if the Jaccard similarity of their sets of lower-cased word shingles is at least `similarity`.
    There are no false positives; see `LshForest` for the false negative rate. A text without words matches nothing.
    Repeated rows are duplicates of each other and get the same result. Null ids sort last, so a row with a null id
    is kept only if every id in its component is null.
    """
    memberships = _assign_components(documents, similarity, shingle_words, forest)
    return memberships.select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("component.doc_id").alias("component_id"),
        col("key.doc_id").eqNullSafe(col("component.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Keep exactly one row with the smallest id per `find_near_duplicates` component, preserving all columns."""
    memberships = _assign_components(documents, similarity, shingle_words, forest)
    canonical_keys = store(
        memberships.select(col("component").alias("key")).distinct(), "survivors"
    )
    return (
        key_documents(documents)
        .dropDuplicates(["key"])
        .join(canonical_keys, "key")
        .select("document.*")
    )
