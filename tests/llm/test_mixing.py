import random
from collections import Counter, defaultdict

import pytest

from careledger.llm.mixing import fixed_weights, mix_sources, plan_mix, cyclic_weights
from tests.llm.texts import make_documents, collect_sorted


def make_sized_documents(spark, rows):
    """Build a documents DataFrame from (doc_id, word count or None, source) tuples."""
    document_rows = [
        (doc_id, None if size is None else "w " * size, source)
        for doc_id, size, source in rows
    ]
    return make_documents(spark, document_rows, "source string")


def test_cycles_weights_in_code_point_order_and_redistributes_excess(spark):
    sizes = {"B": 10, "a": 70, "é": 500, "￿": 0, "🙂": 400, None: 20}
    plan_df = plan_mix(
        make_sized_documents(
            spark, [(1, size, source) for source, size in sizes.items()]
        ),
        cyclic_weights([5, 2, 1]),
    )
    expected_targets = {
        "B": 30,
        "a": 210,
        "é": 700 / 3,
        "￿": 0,
        "🙂": 1400 / 3,
        None: 60,
    }
    assert {row.source: row.target for row in plan_df.collect()} == pytest.approx(
        expected_targets
    )


def test_each_source_is_within_half_a_document_of_target_regardless_of_partitioning(
    spark, many_partitions
):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.randint(1, 40), rng.choice(["hot", "hot", "a", "b", "c", None]))
        for doc_id in range(1500)
    ]
    df = make_sized_documents(
        spark,
        [*rows, (-1, None, "a"), (-2, 0, "a"), (None, 7, "b"), (-3, 50_000, "long")],
    )
    plan_df = plan_mix(df, cyclic_weights([5, 2, 1]), fan_in=8).drop("key")
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        assert sum(row.size for row in source_rows) == source_rows[0].source_size
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert (
            abs(sampled_size - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            (
                abs(row.copies - row.target / row.source_size) < 1
                if row.size
                else not row.copies
            )
            for row in source_rows
        )
    assert collect_sorted(plan_df) == collect_sorted(
        plan_mix(df.repartition(3), cyclic_weights([5, 2, 1]), fan_in=8).drop("key")
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    df = make_sized_documents(
        spark, [(doc_id, 30 if doc_id % 2 else 2, "only") for doc_id in range(4000)]
    )
    sampled_counts = Counter(
        row.size
        for row in plan_mix(df, fixed_weights({"only": 1}), share=0.3).collect()
        if row.copies
    )
    assert [sampled_counts[2] / 2000, sampled_counts[30] / 2000] == pytest.approx(
        [0.3, 0.3], abs=0.035
    )


def test_mix_upsamples_whole_rows_and_excludes_unweighted_sources(spark):
    df = make_sized_documents(
        spark,
        [
            (1, 5, None),
            (1, 5, None),
            (None, 10, None),
            (2, None, None),
            (1, 5, "out"),
            (3, 15, "out"),
        ],
    )
    mixed_df = mix_sources(df, fixed_weights({None: 1}))
    assert mixed_df.columns == df.columns
    assert collect_sorted(mixed_df) == collect_sorted(
        make_sized_documents(spark, [(1, 5, None)] * 4 + [(None, 10, None)] * 2)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, 0, None)]])
def test_input_without_words_returns_empty_mix(spark, rows):
    assert mix_sources(
        make_sized_documents(spark, rows), cyclic_weights([5, 2, 1])
    ).isEmpty()
