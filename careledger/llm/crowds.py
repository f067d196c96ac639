"""Exact similarity join for sets in dense regions of the LSH forest, where all-pairs comparison is infeasible.

Uses prefix filtering (Xiao et al., 2008): with shingles ordered by ascending frequency, two similar sets must share
a prefix shingle. This prunes sets that only share a passage. Pairs already in the same connected component are also
skipped, which leaves few comparisons even in a very large cluster of near-duplicates.
"""

from __future__ import annotations

import operator
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
)

from careledger.llm.corpus import store
from careledger.llm.shingles import PARITY_WORDS


def meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Check whether two sets have a Jaccard similarity of at least `threshold`, given their overlap and summed sizes."""
    return (
        overlap.cast("long") * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def explode_prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per prefix `shingle` of each set, with the set's index `entry`.

    A prefix shingle is one that could be the rarest shared with a similar set. The entry's `rest` counts the
    shingles from this one onwards, which is an upper bound on the overlap.
    """
    node_shingles = sets.select("node", explode("shingles").alias("shingle"))
    shared_shingles = store(
        node_shingles.groupBy("shingle").count().filter(col("count") > 1),
        "shared-shingles",
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    ranked = (
        node_shingles.join(shared_shingles, "shingle")
        .groupBy("node")
        .agg(rarest_first.alias("shared"))
    )
    ranked = ranked.join(sets.drop("shingles"), "node").withColumn(
        "n_shared", size("shared")
    )
    min_overlap = floor(col("size") * threshold.numerator / threshold.denominator)
    prefix = F.slice(
        "shared", 1, greatest(col("n_shared") - min_overlap + 1, lit(0)).cast("int")
    )
    prefix_rows = ranked.select(
        "node",
        "size",
        "parities",
        "n_shared",
        posexplode(prefix).alias("place", "shingle"),
    )
    entry = struct(
        (col("n_shared") - col("place")).alias("rest"), "node", "size", "parities"
    )
    return prefix_rows.select("shingle", entry.alias("entry"))


def _find_candidate_pairs(
    left_entries: DataFrame,
    right_entries: DataFrame,
    threshold: Fraction,
    condition: Column,
) -> DataFrame:
    """Find pairs that share a prefix shingle and pass the positional and parity filters. Neither drops a true match."""
    left, right = col("entry"), col("partner")
    hamming_distance = reduce(
        operator.add,
        (
            bit_count(left["parities"][word].bitwiseXOR(right["parities"][word]))
            for word in range(PARITY_WORDS)
        ),
    )
    size_sum = left["size"] + right["size"]
    positional_filter = meets_jaccard_threshold(
        least(left["rest"], right["rest"]), size_sum, threshold
    )
    parity_filter = meets_jaccard_threshold(
        shiftright(size_sum - hamming_distance, 1), size_sum, threshold
    )
    pairs = left_entries.join(right_entries, "shingle").filter(
        condition & positional_filter & parity_filter
    )
    return pairs.select(left["node"].alias("node"), right["node"].alias("other"))


def find_centre_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set with the most representative set of each prefix shingle (for near-duplicates, their original)."""
    centrality = struct(col("entry.rest") / col("entry.size"), "entry.node")
    centres = store(
        entries.groupBy("shingle").agg(max_by("entry", centrality).alias("partner")),
        "centres",
    )
    return _find_candidate_pairs(
        entries, centres, threshold, col("entry.node") != col("partner.node")
    )


def find_cross_component_pairs(
    entries: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find all pairs that could still merge two components. The probe side excludes each shingle's largest component."""
    labelled = entries.join(components, col("entry.node") == col("node"), "left")
    labelled = labelled.select(
        "shingle", "entry", coalesce("component", "entry.node").alias("component")
    )
    labelled = store(labelled, "labelled-shingles")
    component_counts = labelled.groupBy("shingle", "component").count()
    shingle_stats = component_counts.groupBy("shingle").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        count("*").alias("components"),
    )
    cross_component_entries = labelled.join(
        store(shingle_stats.filter(col("components") > 1), "contested-shingles"),
        "shingle",
    )
    probe_entries = store(
        cross_component_entries.filter(col("component") != col("largest")),
        "asking-shingles",
    )
    index_entries = labelled.select(
        "shingle", col("entry").alias("partner"), col("component").alias("elsewhere")
    )
    return _find_candidate_pairs(
        probe_entries, index_entries, threshold, col("component") != col("elsewhere")
    )
