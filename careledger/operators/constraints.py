"""Table-level validation: constraint checks on extracts and health checks on stored records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
)

from careledger.functions.exact import percent, sum_where
from careledger.functions.lists import lookup, build_summary
from careledger.operators.loading import domain_checks
from careledger.operators.ordered import global_window
from careledger.operators.quality import Severity, standard_rules
from careledger.sources.schemas import RECORD_TABLES
from careledger.sources.tables import Records

NULLABLE_COLUMNS = ("approved_amount", "payment_days")
UNIQUE_COLUMNS = {
    "patients": ("patient_id",),
    "visits": ("visit_id",),
    "billing": ("bill_id", "visit_id"),
}
FOREIGN_KEYS = {"visits": ("patient_id", "patients"), "billing": ("visit_id", "visits")}


def _count_orphans(records: Records, table: str) -> DataFrame:
    """Return a row count `n` and an `is_orphan` flag per foreign key. Pre-aggregating avoids join skew on hot keys."""
    key, parent_table = FOREIGN_KEYS[table]
    parent_keys = (
        getattr(records, parent_table)
        .select(key, lit(True).alias("matched"))
        .distinct()
    )
    key_counts = (
        getattr(records, table)
        .groupBy(key)
        .agg(count("*").alias("n"))
        .join(parent_keys, key, "left")
    )
    return key_counts.withColumn("is_orphan", isnotnull(key) & isnull("matched"))


def _table_violations(records: Records, table: str) -> DataFrame:
    def build_report_row(
        name: str, kind: str, violations: Column, rows_checked: Column
    ) -> dict[str, object]:
        constraint_fields = {
            "source_table": table,
            "column_name": name,
            "constraint_kind": kind,
        }
        return constraint_fields | {
            "violations": violations,
            "rows_checked": rows_checked,
        }

    columns = RECORD_TABLES[table].names
    checks = [
        *[
            (name, "not_null", count_if(isnull(name)))
            for name in columns
            if name not in NULLABLE_COLUMNS
        ],
        *[
            (name, "check", count_if(~is_valid))
            for name, is_valid in domain_checks().items()
            if name in columns
        ],
        *[
            (name, "unique", count(name) - count_distinct(name))
            for name in UNIQUE_COLUMNS[table]
        ],
    ]
    report = build_summary(
        getattr(records, table),
        [build_report_row(*check, count("*")) for check in checks],
    )
    if table not in FOREIGN_KEYS:
        return report
    orphan_count = sum_where(col("is_orphan"), "n")
    total_count = sum_where(lit(True), "n")
    foreign_key_row = build_report_row(
        FOREIGN_KEYS[table][0], "foreign_key", orphan_count, total_count
    )
    return report.unionByName(
        build_summary(_count_orphans(records, table), [foreign_key_row])
    )


def constraint_violations(records: Records) -> DataFrame:
    """Count the violations of each not-null, domain, unique and foreign key constraint independently."""
    return reduce(
        DataFrame.unionByName,
        (_table_violations(records, table) for table in records._fields),
    )


def _evaluate_checks(
    df: DataFrame, checks: Mapping[str, tuple[Severity, Column, Column]]
) -> DataFrame:
    """Evaluate checks in a single pass. Each check is a (severity, scope predicate, failure predicate) tuple."""
    report_rows = (
        {
            "check_name": name,
            "severity": severity.name,
            "records_flagged": count_if(is_flagged),
            "records_total": count_if(in_scope),
        }
        for name, (severity, in_scope, is_flagged) in checks.items()
    )
    return build_summary(df, report_rows)


def run_health_checks(
    patients: DataFrame, visits: DataFrame, billing: DataFrame
) -> DataFrame:
    """Run twelve data quality checks on the record tables, including rows excluded from the spine.

    For claim checks, the denominator is either all claims or the claims with the status being checked.
    """
    error = Severity.ERROR
    warn = Severity.WARN
    info = Severity.INFO
    violates = {rule.name: rule.broken for rule in standard_rules({})}
    all_rows = lit(True)
    is_paid, is_pending, is_rejected = (
        col("claim_status") == status for status in ("Paid", "Pending", "Rejected")
    )
    claim_checks = {
        "paid_missing_approved_amount": (
            error,
            is_paid,
            violates["paid_missing_approved"],
        ),
        "rejected_with_positive_approved": (
            error,
            is_rejected,
            violates["rejected_with_approved"],
        ),
        "approved_exceeds_billed": (
            error,
            all_rows,
            violates["approved_exceeds_billed"],
        ),
        "paid_missing_payment_days": (
            warn,
            is_paid,
            violates["paid_missing_payment_days"],
        ),
        "billed_at_floor_500": (warn, all_rows, violates["billed_at_floor"]),
        "pending_with_approved_amount": (
            info,
            is_pending,
            violates["pending_with_approved"],
        ),
        "approved_amount_missing_any": (info, all_rows, isnull("approved_amount")),
    }
    visit_checks = {
        "visits_without_billing": (error, all_rows, isnull("has_claim")),
        "visit_before_registration": (
            warn,
            all_rows,
            violates["visit_before_registration"],
        ),
        "billing_before_visit": (
            warn,
            isnotnull("has_claim"),
            violates["billing_before_visit"],
        ),
        "los_at_floor_0_5h": (warn, all_rows, violates["los_at_floor"]),
    }
    patient_checks = {"patients_without_visits": (info, all_rows, isnull("has_visit"))}

    claims = billing.withColumn("has_claim", lit(True))
    patients_with_visits = visits.select(
        "patient_id", lit(True).alias("has_visit")
    ).distinct()
    joined_visits = visits.join(patients, "patient_id", "left").join(
        claims, "visit_id", "left"
    )
    return (
        _evaluate_checks(billing, claim_checks)
        .unionByName(_evaluate_checks(joined_visits, visit_checks))
        .unionByName(
            _evaluate_checks(
                patients.join(patients_with_visits, "patient_id", "left"),
                patient_checks,
            )
        )
        .withColumn("pct_flagged", percent("records_flagged", "records_total", 2))
    )


def rank_failed_checks(checks: DataFrame) -> DataFrame:
    """Rank the failed checks from `run_health_checks` by severity, then by flagged row count in descending order."""
    severity = lookup(col("severity"), {level.name: level.value for level in Severity})
    urgency_window = global_window().orderBy(
        severity, desc("records_flagged"), "check_name"
    )
    return checks.filter(col("records_flagged") > 0).select(
        row_number().over(urgency_window).alias("urgency"), "*"
    )
