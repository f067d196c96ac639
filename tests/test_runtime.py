from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, reflect

from careledger.operators.ordered import with_row_index
from careledger.runtime import (
    collect_bounded,
    run_with_cleanup,
    get_checkpoint_dir,
    repartition_if_needed,
    stage,
)
from careledger.sources.files import list_dir


def mock_cluster_session(conf):
    """Return a mock YARN session with no checkpoint directory set."""
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"})
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session({}))


def test_row_index_is_materialized_and_not_recomputed(spark):
    """Recomputing the index after an executor failure could number the rows differently."""
    random_uuid = reflect(lit("java.util.UUID"), lit("randomUUID"))
    indexed_df = with_row_index(
        spark.range(200).withColumn("draw", random_uuid), "place", ["draw"]
    )
    assert sorted(indexed_df.select("id", "place").collect()) == sorted(
        indexed_df.drop("draw").collect()
    )


def test_repartitions_only_when_partition_count_is_low(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    single_partition_df = spark.range(100, numPartitions=1)
    many_partitions_df = spark.range(100, numPartitions=50)
    assert repartition_if_needed(single_partition_df, "id").rdd.getNumPartitions() == 6
    assert repartition_if_needed(many_partitions_df, "id") is many_partitions_df


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_run_with_cleanup_deletes_intermediate_data_and_keeps_result(spark):
    def compute():
        return stage(spark.range(3), "on-the-way").filter("id > 0")

    result_df = run_with_cleanup(compute, lambda df: stage(df, "outcome"))
    names = list_dir(spark, get_checkpoint_dir(spark))
    assert result_df.count() == 2 and not [
        name for name in names if name.startswith("on-the-way")
    ]
