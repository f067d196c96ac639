"""Exploratory data analysis: all profiling and business reports for a spine, plus the feature frame."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from careledger.catalogue import require_no_leakage
from careledger.domain import MODELS, KnownValues
from careledger.functions.lists import build_summary
from careledger.operators import diagnostics, flow, profiling, revenue, scorecards
from careledger.operators.quality import handling_policy, rule_report, standard_rules
from careledger.operators.signal import mutual_information
from careledger.operators.splits import class_balance
from careledger.plans.exports import export_reports
from careledger.plans.feature_store import write_feature_frame
from careledger.runtime import run_in_parallel, staged
from careledger.sources import files
from careledger.sources.releases import ReleaseStore

SPINE_REPORTS = {
    "column_profile": diagnostics.spine_profile,
    "missingness": profiling.missing_values,
    "capture_floor_analysis": diagnostics.capture_floors,
    "status_vs_approved": diagnostics.approvals_by_status,
    "temporal_consistency": diagnostics.date_order,
    "date_field_monthly": diagnostics.monthly_date_counts,
    "network_flow_monthly": flow.monthly_network_flow,
    "flow_by_weekday": flow.weekday_flow,
    "length_of_stay_drivers": flow.stay_by_dimension,
    "visits_per_patient": flow.visit_count_distribution,
    "department_scorecard": scorecards.departments,
    "insurer_behavior": scorecards.insurers,
    "denial_cohort": revenue.denials_by_band,
    "rejection_analysis": revenue.rejections_by_dimension,
    "revenue_waterfall": revenue.waterfall,
    "time_split": class_balance,
}

FRAME_REPORTS = {
    "feature_signal": mutual_information,
    "feature_frame_profile": profiling.exact_profile,
}


def run_exploration(spine: DataFrame, known: KnownValues, output_dir: str) -> DataFrame:
    """Publish all tables as the next release of `output_dir`, and return their row counts as read from storage."""
    require_no_leakage(*MODELS.values())
    spark = spine.sparkSession
    rules = standard_rules(known)

    def export_features(
        staged_spine: DataFrame, release_dir: str
    ) -> dict[str, DataFrame]:
        features_df = write_feature_frame(staged_spine, release_dir)
        feature_reports = {
            name: partial(report, features_df) for name, report in FRAME_REPORTS.items()
        }
        return {"feature_frame": features_df} | export_reports(
            spark, feature_reports, release_dir
        )

    # Materialize the spine so that every table uses the same snapshot and the joins run only once.
    with staged(spine, "spine") as staged_spine, ReleaseStore(
        spark, output_dir
    ).publish() as release_dir:
        reports = {
            name: partial(report, staged_spine)
            for name, report in SPINE_REPORTS.items()
        }
        reports["quality_rule_report"] = partial(
            rule_report, staged_spine, rules, "spine"
        )
        files.write_json(
            spark, f"{release_dir}/handling_policy.json", handling_policy(rules)
        )
        feature_exports, spine_exports = run_in_parallel(
            spark,
            partial(export_features, staged_spine, release_dir),
            partial(export_reports, spark, reports, release_dir),
        )
    exports = spine_exports | feature_exports
    table_names_df = reduce(
        DataFrame.union,
        (df.select(lit(name).alias("name")) for name, df in exports.items()),
    )
    summary_rows = (
        {"table_name": name, "row_count": count_if(col("name") == name)}
        for name in exports
    )
    return build_summary(table_names_df, summary_rows)
