"""Data skew tests with cluster-like join planning: a key holding a third of the rows must be split across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, repeat, spark_partition_id

from careledger import runtime
from careledger.operators.outcomes import with_outcomes
from careledger.operators.spine import build_spine
from tests.rows import claim, day, make_log_row, patient, records, table, visit

NUM_ROWS = 9000

# Disable automatic broadcast joins and lower the AQE thresholds so a partition of a few kilobytes counts as large.
CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.leafNodeDefaultParallelism": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def skewed_key(row_id):
    return 0 if row_id % 3 == 0 else row_id


@pytest.fixture(scope="module")
def cluster(spark):
    session = spark.newSession()
    for name, value in CLUSTER_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def stored(cluster):
    visits = [
        visit(
            i,
            skewed_key(i),
            visit_date=day(skewed_key(i) % 300),
            doctor_id=skewed_key(i),
        )
        for i in range(NUM_ROWS)
    ]
    return records(
        cluster,
        list(map(patient, range(NUM_ROWS))),
        visits,
        list(map(claim, range(NUM_ROWS))),
    )


def largest_partition_fraction(df):
    partition_sizes = [
        row[1]
        for row in runtime.checkpoint(df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS
    return max(partition_sizes) / NUM_ROWS


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("Initial Plan")[0]


def test_spine_join_splits_skewed_patient_key(stored, capsys):
    spine_df = build_spine(*stored)
    assert "SortMergeJoin(skew=true) [patient_id" in get_final_plan(
        spine_df.groupBy("patient_id").count(), capsys
    )
    assert largest_partition_fraction(spine_df) < 0.15


def test_all_outcome_joins_split_skewed_visit_key(cluster, stored, capsys):
    log_df = table(
        cluster,
        "prediction_log",
        [make_log_row(i, visit_id=skewed_key(i)) for i in range(NUM_ROWS)],
    )
    assert (
        get_final_plan(
            with_outcomes(log_df, stored).select("id", "actual_class"), capsys
        ).count("skew=true")
        == 3
    )


def test_log_window_uses_shuffled_hash_joins_without_sorting(cluster, stored, capsys):
    log_df = table(
        cluster,
        "prediction_log",
        [make_log_row(i, visit_id=skewed_key(i)) for i in range(NUM_ROWS)],
    )
    default_df, window_df = (
        with_outcomes(log_df, stored, is_small).select("id", "visit_date")
        for is_small in (False, True)
    )
    plan = get_final_plan(window_df, capsys)
    assert plan.count("ShuffledHashJoin(skew=true)") == 3 and "Sort" not in plan
    assert sorted(window_df.collect()) == sorted(default_df.collect())


def test_broadcasts_only_when_measured_size_is_within_limit(cluster, capsys):
    notes_df = cluster.range(10).withColumn("note", repeat(lit("x"), 1000))

    def get_join_plan(max_bytes):
        return get_final_plan(
            cluster.range(100).join(
                runtime.broadcast_if_small(notes_df, max_bytes), "id"
            ),
            capsys,
        )

    assert "BroadcastHashJoin" in get_join_plan(20_000)
    assert "BroadcastHashJoin" not in get_join_plan(5000)
