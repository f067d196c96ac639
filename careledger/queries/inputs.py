"""Shared readers that build query inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careledger.operators.outcomes import (
    OUTCOME_COLUMNS,
    filter_claim_rows,
    with_outcomes,
)
from careledger.operators.spine import build_spine
from careledger.operators.splits import TimeSplit
from careledger.runtime import repartition_if_needed
from careledger.sources.tables import Records, read_records, read_table


def read_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_spine(*read_records(spark, data_dir))


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spine(spark, data_dir).select(*OUTCOME_COLUMNS)


def read_repartitioned_records(spark: SparkSession, data_dir: str) -> Records:
    """Read the records, repartitioning visits if needed so that expensive per-visit work has enough parallelism."""
    records = read_records(spark, data_dir)
    return records._replace(visits=repartition_if_needed(records.visits, "visit_id"))


def read_repartitioned_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_spine(*read_repartitioned_records(spark, data_dir))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def read_logged_outcomes(
    spark: SparkSession, data_dir: str, with_splits: bool = False
) -> DataFrame:
    """Join logged predictions to their outcomes. Split labels are optional because they need an extra spine scan."""
    outcomes = with_outcomes(read_log(spark, data_dir), read_records(spark, data_dir))
    return (
        TimeSplit.of(read_spine(spark, data_dir)).label(outcomes)
        if with_splits
        else outcomes
    )


def read_logged_claims(
    spark: SparkSession, data_dir: str, with_splits: bool = False
) -> DataFrame:
    return filter_claim_rows(read_logged_outcomes(spark, data_dir, with_splits))
