import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from careledger.llm.components import connected_components
from careledger.llm.lsh_forest import LshForest, search_forest
from careledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from careledger.runtime import create_literal_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    random_prose,
    collect_sorted,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    roots = reference_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in sorted(shingle_sets)
    ]


def replace_random_words(rng, words, n_edits):
    replacements = dict(
        zip(rng.sample(range(len(words)), n_edits), random_words(rng, n_edits))
    )
    return " ".join(replacements.get(pos, word) for pos, word in enumerate(words))


@pytest.mark.parametrize(
    "forest",
    [LshForest(), LshForest(leaf_size=2, best_neighbours=0)],
    ids=["default", "exact way only"],
)
def test_components_match_brute_force(spark, many_partitions, forest):
    rng = random.Random(1)
    included_base, excluded_base, chain_words, boundary_words, long_doc_words = (
        random_words(rng, count) for count in (150, 150, 600, 24, 40_000)
    )
    passage = random_prose(rng, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["ONE", "Élan vital", "élan vital"],
        *[
            replace_random_words(rng, included_base, rng.randint(0, 4))
            for _ in range(150)
        ],
        *[
            replace_random_words(rng, excluded_base, rng.randint(1, 3))
            for _ in range(80)
        ],
        *[" ".join(chain_words[start : start + 200]) for start in range(0, 400, 12)],
        *[f"{passage} {random_prose(rng, rng.randint(3, 30))}" for _ in range(60)],
        *[
            " ".join(boundary_words),
            " ".join(boundary_words[:21]),
            " ".join(boundary_words[4:]),
        ],
        *[replace_random_words(rng, long_doc_words, 100) for _ in range(2)],
    ]
    rows = list(enumerate(rng.sample(texts, len(texts)), start=-5))
    assert collect_sorted(
        find_near_duplicates(make_documents(spark, rows), 0.85, forest=forest)
    ) == brute_force_near_duplicates(rows, 85)


def test_nodes_sharing_a_prefix_are_paired_or_both_unresolved_across_batches_and_partitions(
    spark, many_partitions
):
    rng = random.Random(2)
    forest = LshForest(trees=1, min_depth=1, max_depth=2, leaf_size=3)
    signatures = [
        bytes([rng.randrange(150), 0, rng.randrange(3), 0]) for _ in range(400)
    ]
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64")
    try:
        pairs, unresolved = search_forest(
            create_literal_df(
                spark, enumerate(signatures), "node long, signature binary"
            ),
            forest,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    pairs, unresolved = set(map(frozenset, pairs.collect())), {
        row.node for row in unresolved.collect()
    }
    same_prefix_pairs = {
        frozenset(pair)
        for pair in combinations(range(400), 2)
        if len({signatures[node][0] for node in pair}) == 1
    }
    assert (
        pairs <= same_prefix_pairs
        and all(pair <= unresolved for pair in same_prefix_pairs - pairs)
        and len(unresolved) < 300
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rng = random.Random(3)
    text = random_prose(rng, 100)
    other_text = random_prose(rng, 100)
    null_id_text = random_prose(rng, 100)
    rows = [
        (7, text),
        (7, text),
        (None, text),
        (9, text + " more"),
        (7, other_text),
        (None, null_id_text),
        (1, None),
        (2, ""),
    ]
    df = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted(deduplicated_df) == collect_sorted(
        make_documents(
            spark,
            [(7, text), (7, other_text), (None, null_id_text), (1, None), (2, "")],
        )
    )
    assert collect_sorted(find_near_duplicates(df), "doc_id", "component_id", "kept")[
        2:
    ] == [*[(7, 7, True)] * 3, (9, 7, False), (None, 7, False), (None, None, True)]


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_connected_components_on_long_chains_stars_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(100)] + [
        (299, node) for node in range(200, 300)
    ]
    edges += [(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(200)]
    expected = {
        node: root
        for node, root in reference_connected_components(range(600), edges).items()
        if node != root
    }
    assert collect_sorted(
        connected_components(create_literal_df(spark, edges, "node long, other long"))
    ) == sorted(expected.items())
