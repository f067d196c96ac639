"""SimHash fingerprinting and Hamming radius search, using only native Spark expressions.

Based on Charikar (2002) and Manku, Jain and Das Sarma (2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_sort,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    format_string,
    get,
    inline,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from careledger.llm.corpus import store, stored_as, text_or_empty, split_words

BITS = 64
MAX_TERM_WEIGHT = 16

# Each 64-bit sum packs the weight totals of two bit positions into 32-bit lanes. The lanes cannot overflow:
# a text's total weight is bounded by its size, which is under 2^31 bytes.
_LANE_BITS = BITS // 2
_LANE_LOW_BIT_MASK = 1 << _LANE_BITS | 1


def fingerprint_documents(
    documents_df: DataFrame, key_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `key_columns` and the 64-bit SimHash `fingerprint` of each text.

    Terms are the distinct lowercased words. A bit is set when the terms whose hash has that bit carry more than half
    the total weight. A term's weight is its byte length, capped at MAX_TERM_WEIGHT: long words tend to be rare, and
    avoiding corpus statistics keeps fingerprints comparable across runs. Ties give 0, so a null or empty text has
    fingerprint 0. Rows with the same keys and text are deduplicated.
    """
    key_aliases = [f"key_{index}" for index in range(len(key_columns))]
    tokenized_df = documents_df.select(
        *[col(key).alias(alias) for key, alias in zip(key_columns, key_aliases)],
        xxhash64(text_or_empty()).alias("content"),
        array_distinct(split_words(lower(text_or_empty()))).alias("terms"),
    )
    terms_df = tokenized_df.select(
        *key_aliases, "content", explode_outer("terms").alias("term")
    )
    weight = least(coalesce(octet_length("term"), lit(0)), lit(MAX_TERM_WEIGHT))
    weighted_hashes_df = terms_df.select(
        *key_aliases, "content", xxhash64("term").alias("hash"), weight.alias("weight")
    )
    bit_weight_sums = [
        F.sum(
            shiftrightunsigned("hash", bit).bitwiseAND(_LANE_LOW_BIT_MASK)
            * col("weight")
        )
        for bit in range(_LANE_BITS)
    ]
    bit_weights_df = weighted_hashes_df.groupBy(*key_aliases, "content").agg(
        array(*bit_weight_sums).alias("for"), F.sum("weight").alias("cast")
    )

    def append_majority_bit(acc: Column, bit: Column) -> Column:
        """Append the next bit, most significant first. Unrolling would generate a huge method for the JVM to compile."""
        lanes = col("for")[bit % _LANE_BITS]
        bit_weight = when(
            bit < _LANE_BITS, lanes.bitwiseAND(2**_LANE_BITS - 1)
        ).otherwise(shiftrightunsigned(lanes, _LANE_BITS))
        return shiftleft(acc, 1).bitwiseOR(
            (bit_weight > col("cast") - bit_weight).cast("long")
        )

    fingerprint = aggregate(
        sequence(lit(BITS - 1), lit(0)), lit(0).cast("long"), append_majority_bit
    )
    return bit_weights_df.select(
        *[col(alias).alias(key) for key, alias in zip(key_columns, key_aliases)],
        fingerprint.alias("fingerprint"),
    )


def hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def as_hex(fingerprint: Column) -> Column:
    return format_string("%016x", fingerprint)


def _table_masks(radius: int, blocks: int) -> list[int]:
    """Return the signed prefix mask of each permuted table, one per combination of `blocks - radius` blocks.

    Neighbours differ in at most `radius` blocks, so they share a prefix in at least one table.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(f"expected 0 <= radius < blocks <= {BITS}")
    boundaries = [block * BITS // blocks for block in range(blocks + 1)]
    masks = map(
        sum,
        combinations(
            [2**high - 2**low for low, high in pairwise(boundaries)], blocks - radius
        ),
    )
    return [mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask for mask in masks]


def _group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    """Aggregate to one row per distinct fingerprint, so duplicates are indexed only once."""
    aggregations = (F.count("*").alias("documents"), F.min("doc_id").alias("first_id"))
    return store(
        fingerprints.groupBy("fingerprint").agg(*aggregations), "fingerprint-classes"
    )


def _build_neighbour_lists(
    groups_df: DataFrame, radius: int, blocks: int, tile_size: int
) -> DataFrame:
    """Return partial `neighbours` lists for each `member`. Each neighbour appears exactly once across a member's rows.

    Large buckets are split into tiles of about `tile_size` members, and each pair of tiles has its own join key.
    """
    masks = array(*[lit(mask).cast("long") for mask in _table_masks(radius, blocks)])
    bucket_keys = ["mask", "leading"]
    entries_df = groups_df.select(
        struct("*").alias("member"), explode(masks).alias("mask")
    )
    entries_df = entries_df.withColumn(
        "leading", col("member.fingerprint").bitwiseAND(col("mask"))
    )
    candidate_buckets_df = store(
        entries_df.groupBy(*bucket_keys).count().filter(col("count") > 1),
        "fingerprint-buckets",
    )
    tiles_df = store(
        entries_df.join(candidate_buckets_df, bucket_keys)
        .withColumn("tiles", ceil(col("count") / tile_size))
        .groupBy(
            *bucket_keys,
            "tiles",
            pmod(xxhash64("member.fingerprint"), "tiles").alias("tile"),
        )
        .agg(collect_list("member").alias("members")),
        "fingerprint-tiles",
    )
    tile_indices = explode(sequence(lit(0), col("tiles") - 1))
    left_df = tiles_df.select(
        *bucket_keys, col("tile").alias("row"), tile_indices.alias("column"), "members"
    )
    right_df = left_df.toDF(*bucket_keys, "column", "row", "others")

    def is_first_table_match(member: Column, other: Column) -> Column:
        differing_bits = member["fingerprint"].bitwiseXOR(other["fingerprint"])
        first_matching_mask = get(
            F.filter(masks, lambda mask: mask.bitwiseAND(differing_bits) == 0), 0
        )
        return bit_count(differing_bits).between(1, radius) & (
            first_matching_mask == col("mask")
        )

    def with_neighbours(member: Column) -> Column:
        neighbours = F.filter(
            "others", lambda other: is_first_table_match(member, other)
        )
        return struct(member.alias("member"), neighbours.alias("neighbours"))

    matches = F.filter(
        transform("members", with_neighbours),
        lambda entry: size(entry["neighbours"]) > 0,
    )
    return left_df.join(right_df, [*bucket_keys, "row", "column"]).select(
        inline(matches)
    )


@stored_as("hamming-pairs")
def hamming_pairs(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6, tile_size: int = 256
) -> DataFrame:
    """Return `doc_id`, `other_id` and `distance` once for each pair of distinct fingerprints within `radius`.

    Each fingerprint is represented by its smallest ID. Increasing `blocks` gives more tables with smaller buckets.
    """
    neighbours_df = _build_neighbour_lists(
        _group_by_fingerprint(fingerprints), radius, blocks, tile_size
    )
    pairs_df = neighbours_df.select("member", explode("neighbours").alias("other"))
    left = col("member.fingerprint")
    right = col("other.fingerprint")
    ids = array_sort(array("member.first_id", "other.first_id"))
    return pairs_df.filter(left < right).select(
        ids[0].alias("doc_id"),
        ids[1].alias("other_id"),
        hamming_distance(left, right).alias("distance"),
    )


@stored_as("neighbours")
def _aggregate_neighbours(
    fingerprints: DataFrame, radius: int, blocks: int, tile_size: int
) -> DataFrame:
    groups_df = _group_by_fingerprint(fingerprints)
    document_count = aggregate(
        "neighbours.documents", lit(0).cast("long"), lambda acc, count: acc + count
    )
    first_id = array_min("neighbours.first_id")
    return (
        _build_neighbour_lists(groups_df, radius, blocks, tile_size)
        .select(
            "member.fingerprint",
            document_count.alias("documents"),
            first_id.alias("first_id"),
        )
        .unionByName(groups_df)
        .groupBy("fingerprint")
        .agg(
            (F.sum("documents") - 1).alias("n_neighbours"),
            F.min("first_id").alias("first_neighbour_id"),
        )
    )


def count_neighbours(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6, tile_size: int = 256
) -> DataFrame:
    """Add or replace the `n_neighbours` and `first_neighbour_id` columns.

    `n_neighbours` counts the other rows within `radius`. `first_neighbour_id` is the smallest ID among those rows
    and the row itself. Pairs are counted without being materialized as rows.
    """
    neighbour_stats_df = _aggregate_neighbours(fingerprints, radius, blocks, tile_size)
    return fingerprints.drop("n_neighbours", "first_neighbour_id").join(
        neighbour_stats_df, "fingerprint"
    )
