"""Table I/O for a data directory with one Parquet file or directory per table, named `<table>.parquet`."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from careledger.domain import KnownValues
from careledger.runtime import collect_bounded
from careledger.sources.schemas import SCHEMAS

MAX_KNOWN_VALUES = 100_000


class Records(NamedTuple):
    """DataFrames for the three record tables, ordered from parent to child."""

    patients: DataFrame
    visits: DataFrame
    billing: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return list(zip(self._fields, self))


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def write_table(rows: DataFrame, data_dir: str, table: str) -> DataFrame:
    """Write a new table and return a DataFrame backed by the written files. Fails if the table exists."""
    path = table_path(data_dir, table)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_records(spark: SparkSession, data_dir: str) -> Records:
    return Records(*(read_table(spark, data_dir, table) for table in Records._fields))


def read_raw_records(spark: SparkSession, data_dir: str) -> Records:
    """Read the `raw_` tables, which store extracted values as strings."""
    return Records(
        *(read_table(spark, data_dir, f"raw_{table}") for table in Records._fields)
    )


def read_known_values(spark: SparkSession, data_dir: str) -> KnownValues:
    """Read the allowed category values, a small, manually maintained list that checks embed as literals."""
    domains_df = read_table(spark, data_dir, "category_domains")
    known_values: dict[str, list[str]] = {}
    for field, value in sorted(
        collect_bounded(domains_df, MAX_KNOWN_VALUES, "known category values")
    ):
        known_values.setdefault(field, []).append(value)
    return known_values
