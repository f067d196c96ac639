"""Check running totals, row indexes and quantiles against brute force, with one group spanning many partitions."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import count, desc, spark_partition_id

from careledger.operators.ordered import with_running_totals, with_row_index, with_lag
from careledger.operators.quantiles import Quantile

pytestmark = pytest.mark.usefixtures("many_partitions")

_RNG = random.Random(5)
ROWS = [
    (_RNG.choice(["hot", "hot", None, f"k{i % 40}"]), i, _RNG.randint(0, 9))
    for i in range(900)
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        random.Random(1).sample(ROWS, len(ROWS)), "key string, id int, amount int"
    )


def test_running_totals_accumulate_across_partitions(rows):
    running_totals, totals = {}, defaultdict(int)
    for key, row_id, amount in reversed(ROWS):
        totals[key] += amount
        running_totals[row_id] = totals[key]
    actual = with_running_totals(rows, ["key"], [desc("id")], ["amount"]).collect()
    assert {row.id: (row.amount_running, row.amount_total) for row in actual} == {
        row_id: (running_totals[row_id], totals[key]) for key, row_id, _ in ROWS
    }


def test_hot_key_is_split_across_partitions(rows):
    totals_df = with_running_totals(
        rows.filter("key = 'hot'"), ["key"], ["id"], ["amount"]
    )
    assert (
        len(
            {
                row.task
                for row in totals_df.withColumn("task", spark_partition_id()).collect()
            }
        )
        > 2
    )


def test_lag_crosses_partition_boundaries(rows):
    expected, last_by_key = {}, {}
    for key, row_id, amount in ROWS:
        expected[row_id], last_by_key[key] = last_by_key.get(key), amount
    actual = with_lag(rows, ["key"], ["id"], "amount", "before").collect()
    assert {row.id: row.before for row in actual} == expected


def test_row_index_is_contiguous_and_follows_sort_order(rows):
    indexed_rows = with_row_index(rows, "place", [desc("amount"), "id"]).collect()
    expected = [
        row_id for _, row_id, _ in sorted(ROWS, key=lambda row: (-row[2], row[1]))
    ]
    assert {row.place: row.id for row in indexed_rows} == dict(enumerate(expected))
    assert sorted(row.place for row in with_row_index(rows, "place").collect()) == list(
        range(len(ROWS))
    )


def test_grouped_quantiles_match_numpy(rows):
    quantiles = [Quantile(step, 100) for step in (0, 1, 25, 50, 99, 100)]
    values = rows.unpivot("key", ["id", "amount"], "column", "value")
    counts_df = values.groupBy(*values.columns).agg(count("*").alias("n"))
    ranked_df = with_running_totals(counts_df, ["key", "column"], ["value"], ["n"])
    for key, column, *actual in (
        ranked_df.groupBy("key", "column")
        .agg(*[q.interpolated() for q in quantiles])
        .collect()
    ):
        values = [row[1 if column == "id" else 2] for row in ROWS if row[0] == key]
        assert actual == pytest.approx(
            np.percentile(values, [q.step for q in quantiles]).tolist()
        )
