"""Data quality report for issues that the warehouse constraints do not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.reshape import union_all
from claimloom.schema import CLAIMS, DISPENSING_EVENTS, PATIENTS, Table
from claimloom.sources.tables import Tables

# (check name, table, failure condition), in report order.
CHECKS = (
    ("claims_missing_diagnosis", CLAIMS, "diagnosis_code IS NULL"),
    ("claims_paid_exceeds_billed", CLAIMS, "paid_amount_usd > billed_amount_usd"),
    ("dispensing_missing_delivery_date", DISPENSING_EVENTS, "delivery_date IS NULL"),
    (
        "claims_approved_zero_paid",
        CLAIMS,
        "claim_status = 'Approved' AND paid_amount_usd = 0",
    ),
    ("patients_missing_state", PATIENTS, "coalesce(trim(state), '') = ''"),
)


def warehouse_quality(tables: Tables) -> DataFrame:
    """Return one row per check with its count of failing records. Each table is scanned once."""

    def count_issues(table: Table) -> DataFrame:
        counts = [
            F.count_if(F.expr(cond)).alias(name)
            for name, target, cond in CHECKS
            if target is table
        ]
        return tables[table].agg(*counts).unpivot([], None, "check_name", "issue_count")

    checked_tables = dict.fromkeys(table for _, table, _ in CHECKS)
    report_order = F.array_position(
        F.lit([name for name, _, _ in CHECKS]), F.col("check_name")
    )
    return union_all(map(count_issues, checked_tables)).orderBy(report_order)
