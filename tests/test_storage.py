from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from careledger.sources import files
from careledger.sources.batch_table import BatchTable, compute_digest
from careledger.sources.releases import ReleaseStore


def numbers(spark, table_dir):
    return BatchTable(spark, str(table_dir), "numbers", "id bigint")


def read_ids(table):
    return sorted(row.id for row in table.read().collect())


def test_release_becomes_current_only_after_publish_completes(spark, tmp_path):
    releases = ReleaseStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        releases.current()
    with releases.publish() as first_dir:
        files.write_json(spark, f"{first_dir}/a.json", {"run": 1})
    with pytest.raises(ZeroDivisionError), releases.publish() as failed_dir:
        files.write_json(spark, f"{failed_dir}/a.json", {"run": 1 / 0})
    assert releases.current() == first_dir
    with releases.publish() as second_dir:
        assert releases.current() == first_dir
    assert (
        releases.current(),
        files.read_json(spark, f"{releases.folder(1)}/a.json"),
    ) == (second_dir, {"run": 1})


def test_concurrent_publish_fails_on_second_commit(spark, tmp_path):
    releases = ReleaseStore(spark, str(tmp_path))
    with pytest.raises(
        FileExistsError
    ), releases.publish(), releases.publish() as committed_dir:
        pass
    assert releases.current() == committed_dir


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = numbers(spark, tmp_path)
    assert read_ids(table) == []
    assert table.append(spark.range(2), "first")
    fail_on_last_row = when(col("id") < 8, 5).otherwise(raise_error("stop"))
    with pytest.raises(PySparkException):
        table.append(spark.range(9).withColumn("id", fail_on_last_row), "next")
    reopened = numbers(spark, tmp_path)
    assert not reopened.append(spark.range(2), "first")
    assert reopened.append(spark.range(5, 6), "next")
    assert read_ids(table) == [0, 1, 5]


def test_read_raises_on_table_name_mismatch(spark, tmp_path):
    numbers(spark, tmp_path).append(spark.range(1), "first")
    with pytest.raises(ValueError, match="holds numbers"):
        BatchTable(spark, str(tmp_path), "prediction_log").read()


def test_unmanaged_directories_are_never_deleted(spark, tmp_path):
    directories = files.ManagedDirectories(spark)
    managed_dir = Path(directories.new(str(tmp_path), "mine"))
    unmanaged_dir = tmp_path / "theirs"
    managed_dir.mkdir()
    unmanaged_dir.mkdir()
    assert not any(
        directories.discard(path)
        for path in (str(unmanaged_dir), str(tmp_path), f"{managed_dir}/..")
    )
    assert directories.discard(str(managed_dir))
    assert list(tmp_path.iterdir()) == [unmanaged_dir]


def test_digest_ignores_row_order_but_not_null_position(spark):
    def digest_rows(*rows):
        return compute_digest(spark.createDataFrame(rows, "a string, b string"))

    assert (
        digest_rows(("x", None), ("y", "z"))
        == digest_rows(("y", "z"), ("x", None))
        != digest_rows((None, "x"), ("y", "z"))
    )
