"""The reporting layer: typed tables, SQL views over them, and CSV exports for users without Spark."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from careledger.functions.exact import MONEY_TOTAL_TYPE
from careledger.operators import flow, revenue, scorecards
from careledger.operators.constraints import run_health_checks
from careledger.operators.spine import build_spine
from careledger.plans.exports import export_reports
from careledger.plans.loads import load_into
from careledger.sources.csv_files import NUMBERED, ExtractFormat, read_extract
from careledger.sources.releases import ReleaseStore
from careledger.sources.tables import Records, read_records, write_table

SPINE_VIEWS = {
    "patient_flow_daily": flow.daily_flow,
    "high_risk_worklist": scorecards.high_risk_visits,
    "department_scorecard": scorecards.departments,
    "insurer_behavior": scorecards.insurers,
    "revenue_realization_monthly": revenue.monthly_realization,
    "department_flow_monthly": flow.monthly_department_flow,
    "rejection_analysis": revenue.rejections_by_dimension,
    "doctor_workload": scorecards.doctors,
}

# Maps each exported view to the record count and billed amount columns used for its control totals.
EXPORTED_VIEWS = {
    "department_scorecard": ("visits", "total_billed"),
    "insurer_behavior": ("claims", "total_billed"),
    "revenue_realization_monthly": ("claims", "billed_amount"),
    "department_flow_monthly": ("visits", "total_billed"),
    "rejection_analysis": ("claims", None),
    "doctor_workload": ("visits", "total_billed"),
    "data_quality_checks": ("records_flagged", None),
}


def register_views(
    records: Records, spine: DataFrame, view_names: Iterable[str] = tuple(SPINE_VIEWS)
) -> None:
    """Register the spine, the data quality checks and the named `SPINE_VIEWS` as temporary views."""
    views = {
        "visit_billing_spine": spine,
        "data_quality_checks": run_health_checks(*records),
    }
    views |= {name: SPINE_VIEWS[name](spine) for name in view_names}
    for name, view in views.items():
        view.createOrReplaceTempView(name)


def run_sql(records: Records, statement: str) -> DataFrame:
    """Run Spark SQL over the record tables and views. Only report views named in the statement are registered."""
    for name, table in records.items():
        table.createOrReplaceTempView(name)
    register_views(
        records,
        build_spine(*records),
        [name for name in SPINE_VIEWS if name in statement.lower()],
    )
    return records.visits.sparkSession.sql(statement)


def _control_totals(view_name: str, export_df: DataFrame) -> DataFrame:
    def sum_column(column: str | None) -> Column:
        return coalesce(F.sum(column), lit(0)) if column else lit(None)

    count_column, billed_column = EXPORTED_VIEWS[view_name]
    return export_df.agg(
        lit(view_name).alias("view_name"),
        count("*").alias("row_count"),
        sum_column(count_column).alias("record_total"),
        sum_column(billed_column).cast(MONEY_TOTAL_TYPE).alias("billed_total"),
    )


def build_analytics_layer(
    spark: SparkSession,
    extract_dir: str,
    output_dir: str,
    extract_format: ExtractFormat = NUMBERED,
) -> DataFrame:
    """Load a CSV extract, register the views and export `EXPORTED_VIEWS`, all as one release of `output_dir`.

    Returns control totals computed from the written files, for reconciling the exports with each other.
    """
    with ReleaseStore(spark, output_dir).publish() as release_dir:
        load_into(read_extract(spark, extract_dir, extract_format), release_dir)
        records = read_records(spark, release_dir)
        register_views(
            records,
            write_table(build_spine(*records), release_dir, "visit_billing_spine"),
        )
        views = {name: partial(spark.table, name) for name in EXPORTED_VIEWS}
        exports = export_reports(spark, views, f"{release_dir}/exports")
    return reduce(
        DataFrame.unionByName,
        (_control_totals(name, export_df) for name, export_df in exports.items()),
    )
