import random
from itertools import combinations
from statistics import mean

import pytest
import xxhash

from careledger.llm import simhash
from careledger.runtime import create_literal_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    random_words,
    random_prose,
    collect_sorted,
    split_words,
)

SPARK_HASH_SEED = 42


def to_signed_int64(value):
    return value - 2**64 if value >= 2**63 else value


def bits_apart(first, second):
    return ((first ^ second) % 2**64).bit_count()


def reference_simhash(text):
    bit_sums = [0] * 64
    for term in map(str.encode, set(split_words((text or "").lower()))):
        term_hash, weight = xxhash.xxh64_intdigest(term, SPARK_HASH_SEED), min(
            len(term), simhash.MAX_TERM_WEIGHT
        )
        bit_sums = [
            total + (weight if term_hash >> bit & 1 else -weight)
            for bit, total in enumerate(bit_sums)
        ]
    return to_signed_int64(
        sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)
    )


def test_fingerprints_match_reference_implementation(spark):
    equal_weight_text = "abc xyz"
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                equal_weight_text,
                "x" * 100_000,
                random_prose(random.Random(1), 30_000),
            ]
        )
    )
    rows += [rows[3], (3, "same id, other text"), (None, "no id")]
    actual = collect_sorted(simhash.fingerprint_documents(make_documents(spark, rows)))
    assert actual == sort_rows(
        (doc_id, reference_simhash(text)) for doc_id, text in set(rows)
    )


def test_small_edits_flip_few_bits_and_unrelated_texts_flip_about_half(spark):
    rng = random.Random(2)
    originals = [random_words(rng, 500) for _ in range(30)]
    texts = [
        " ".join(variant)
        for words in originals
        for variant in (words, words[:-2], random_words(rng, 500))
    ]
    fingerprints = [
        fingerprint
        for _, fingerprint in collect_sorted(
            simhash.fingerprint_documents(make_documents(spark, enumerate(texts)))
        )
    ]
    assert mean(map(bits_apart, fingerprints[::3], fingerprints[1::3])) < 2
    assert 30 < mean(map(bits_apart, fingerprints[::3], fingerprints[2::3])) < 34


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (4, 5), (0, 1)])
def test_blocked_hamming_search_matches_brute_force(
    spark, many_partitions, radius, blocks
):
    rng = random.Random(3)
    centres = [0, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64)]
    fingerprints = [
        to_signed_int64(
            rng.choice(centres)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
        for _ in range(200)
    ]
    df = create_literal_df(
        spark, enumerate(fingerprints), "doc_id long, fingerprint long"
    )
    neighbours = [
        [
            other_id
            for other_id, right in enumerate(fingerprints)
            if bits_apart(left, right) <= radius
        ]
        for left in fingerprints
    ]
    counts_df = simhash.count_neighbours(df, radius, blocks, tile_size=4)
    assert collect_sorted(
        counts_df, "doc_id", "n_neighbours", "first_neighbour_id"
    ) == [
        (doc_id, len(neighbour_ids) - 1, neighbour_ids[0])
        for doc_id, neighbour_ids in enumerate(neighbours)
    ]
    pairs = [
        (a, b, bits_apart(fingerprints[a], fingerprints[b]))
        for a, b in combinations(sorted(map(fingerprints.index, set(fingerprints))), 2)
    ]
    actual = collect_sorted(simhash.hamming_pairs(df, radius, blocks, tile_size=4))
    assert actual == sort_rows(pair for pair in pairs if pair[2] <= radius)


def test_empty_input_has_no_fingerprints_or_neighbours(spark):
    assert simhash.count_neighbours(
        simhash.fingerprint_documents(make_documents(spark, []))
    ).isEmpty()
