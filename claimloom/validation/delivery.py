"""Validate every record of a raw delivery, before cleaning and deduplication.

The findings tell the sender what to correct before a load is attempted. Each identifies the file
(``table_name``), the record (``row_no`` and its primary key, ``record_id``) and the column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.cleaning.cleaners import with_raw_text
from claimloom.cleaning.diagnostics import build_findings_report
from claimloom.functions.values import null_if_missing
from claimloom.operators.cleaning import normalize_nulls, pad_identifier
from claimloom.operators.reshape import union_all
from claimloom.schema import (
    CLAIMS,
    DELIVERED_TABLES,
    DISPENSING_EVENTS,
    PRESCRIBERS,
    Table,
)
from claimloom.sources.tables import Tables, cast_to_stored_types
from claimloom.validation import constraints


def check_delivery(raw: Tables, stored: Tables) -> dict[str, DataFrame]:
    """Return the findings of all five checks, keyed by check name."""
    return {
        "check_not_null": check_not_null(raw),
        "check_rules": check_rules(raw),
        "check_type_bounds": check_type_bounds(raw),
        "check_foreign_keys": check_foreign_keys(raw, stored),
        "check_unique": check_unique(raw, stored),
    }


def check_not_null(raw: Tables) -> DataFrame:
    """Report missing required values. Blank or unparseable text does not count as missing."""

    def find_missing_values(table: Table) -> DataFrame:
        checks = constraints.build_required_checks(table.file_fields)
        normalized_df = normalize_nulls(raw[table], (check.column for check in checks))
        return build_findings_report(
            normalized_df, table, (check.finding() for check in checks)
        )

    return union_all(map(find_missing_values, DELIVERED_TABLES)).drop("problem")


def check_rules(raw: Tables) -> DataFrame:
    """Report domain, range and cross-column rule violations. Rules that evaluate to null pass."""

    def find_rule_violations(table: Table) -> DataFrame:
        findings = (
            check.finding()
            for check in constraints.build_rule_checks(table.file_fields)
        )
        return build_findings_report(
            cast_to_stored_types(raw[table], table), table, findings
        )

    tables_with_rules = (
        t for t in DELIVERED_TABLES if any(field.rule for field in t.file_fields)
    )
    return union_all(map(find_rule_violations, tables_with_rules)).drop("problem")


def check_type_bounds(raw: Tables) -> DataFrame:
    """Report values that are ``too_long``, ``oversized`` or ``unreadable`` for their type."""

    def find_type_violations(table: Table) -> DataFrame:
        checks = (
            constraints.build_length_checks(table.file_fields)
            + constraints.build_overflow_checks(table.file_fields)
            + constraints.build_parse_checks(table.file_fields)
        )
        typed_df = cast_to_stored_types(with_raw_text(raw[table], table), table)
        return build_findings_report(
            typed_df, table, (check.finding() for check in checks)
        )

    return union_all(map(find_type_violations, DELIVERED_TABLES))


def check_foreign_keys(raw: Tables, stored: Tables) -> DataFrame:
    """Report foreign keys (as ``parent_id``) with no match in the delivery or the warehouse."""

    def get_known_ids(table: Table) -> DataFrame:
        incoming_ids = raw[table].select(null_if_missing(table.key).alias(table.key))
        return (
            incoming_ids.dropna()
            .unionByName(stored[table].select(table.key))
            .distinct()
        )

    def find_orphans(table: Table) -> DataFrame:
        key_columns = [
            table.key,
            *(field.name for field in table.fields if field.parent),
        ]
        marked_df, checks = constraints.build_foreign_key_checks(
            normalize_nulls(raw[table], key_columns), table, Tables(get_known_ids)
        )
        findings = (check.finding(parent_id=check.column) for check in checks)
        return build_findings_report(marked_df, table, findings)

    return union_all(map(find_orphans, (CLAIMS, DISPENSING_EVENTS))).drop("problem")


def check_unique(raw: Tables, stored: Tables) -> DataFrame:
    """Report duplicate ids within a file, and NPIs shared by multiple prescribers.

    NPIs are compared after padding, together with those of stored prescribers that are absent from
    the file. Duplicate records for the same prescriber do not count as an NPI conflict.
    """

    def report_duplicates(df: DataFrame, table: Table, column: str) -> DataFrame:
        return constraints.find_duplicate_values(df, column).select(
            F.lit(table.raw_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("key_value"),
            "occurrences",
        )

    incoming_df = (
        raw.prescribers.select("prescriber_id", "npi")
        .transform(normalize_nulls, ["prescriber_id", "npi"])
        .dropna(subset=["prescriber_id"])
        .transform(pad_identifier, "npi")
    )
    incoming_ids = incoming_df.select("prescriber_id").distinct()
    unchanged_df = stored.prescribers.select(*incoming_df.columns).join(
        incoming_ids, "prescriber_id", "left_anti"
    )
    duplicate_ids = [
        report_duplicates(normalize_nulls(raw[table], [table.key]), table, table.key)
        for table in DELIVERED_TABLES
    ]
    duplicate_npis = report_duplicates(
        incoming_df.distinct().unionByName(unchanged_df), PRESCRIBERS, "npi"
    )
    return union_all([*duplicate_ids, duplicate_npis])
