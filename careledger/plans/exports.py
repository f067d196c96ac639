"""Export sets of report tables to CSV."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from careledger.runtime import run_in_parallel
from careledger.sources.csv_files import export_csv

Report = Callable[[], DataFrame]


def export_reports(
    spark: SparkSession, reports: Mapping[str, Report], folder: str
) -> dict[str, DataFrame]:
    """Build and export independent reports in parallel, and return each as read back from its CSV files."""

    def export_report(name: str) -> DataFrame:
        return export_csv(reports[name](), folder, name)

    return dict(
        zip(
            reports,
            run_in_parallel(spark, *[partial(export_report, name) for name in reports]),
        )
    )
