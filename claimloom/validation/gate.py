"""Validate a delivered file before it is loaded into its warehouse table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.cleaning.cleaners import (
    STANDARD_COLD_CHAIN_BRANDS,
    standardize_and_validate,
)
from claimloom.functions.values import ISO_DATE
from claimloom.operators.cleaning import REJECTION_COLUMN, reject_rows
from claimloom.operators.joins import is_broadcastable, lookup_join
from claimloom.schema import TABLES, Field, Table
from claimloom.sources.scratch import COMPACT_CODEC, materialize
from claimloom.sources.tables import Tables
from claimloom.validation import constraints
from claimloom.validation.constraints import Check

FAULTS_COLUMN = "faults"
BAD_DATES_COLUMN = "bad_dates"


def validate_records(
    raw_df: DataFrame,
    table: Table,
    stored: Tables,
    cold_chain_brands: Sequence[str] = STANDARD_COLD_CHAIN_BRANDS,
    date_format: str = ISO_DATE,
    reusable: bool = False,
) -> DataFrame:
    """Clean the first record for each id and annotate it with all errors, keeping invalid rows.

    Adds two columns to the output of :func:`~claimloom.cleaning.cleaners.standardize_and_validate`,
    each either null or a list such as ``age: breaks_rule; state: missing``. ``faults`` lists the
    constraints that the cleaned row would violate in the ``stored`` tables, and is null for
    rejected records. ``bad_dates`` lists the unparseable dates that fail a regular load, even on a
    rejected record.

    Each large parent table requires another scan of ``raw_df``, so in that case it is materialized
    first, unless it is already ``reusable``.
    """
    if not reusable and has_large_parent(table, stored):
        raw_df = materialize(raw_df, "records", COMPACT_CODEC)
    # Cleaning does not change foreign keys, so look them up first, while the rows are narrower.
    raw_df, checks = constraints.build_foreign_key_checks(raw_df, table, stored)
    df = standardized_df = standardize_and_validate(
        raw_df, table, cold_chain_brands, date_format
    )
    for field in table.fields:
        if field.unique:
            df = lookup_join(
                df,
                _find_unique_conflicts(standardized_df, table, field, stored),
                [field.name],
            )
            checks.append(Check(field.name, "not_unique", f"_shared_{field.name}"))
    checks += constraints.build_required_checks(table.file_fields)
    checks += constraints.build_length_checks(table.file_fields)
    checks += constraints.build_overflow_checks(table.file_fields)
    checks += constraints.build_rule_checks(table.file_fields)
    date_checks = constraints.build_parse_checks(
        field for field in table.fields if field.strict
    )

    annotated_df = df.withColumns(
        {
            FAULTS_COLUMN: _format_failed_checks(checks),
            BAD_DATES_COLUMN: _format_failed_checks(date_checks),
        }
    )
    return annotated_df.withColumns(
        {
            FAULTS_COLUMN: F.expr(
                f"IF({REJECTION_COLUMN} IS NULL, nullif({FAULTS_COLUMN}, ''), NULL)"
            ),
            BAD_DATES_COLUMN: F.expr(f"nullif({BAD_DATES_COLUMN}, '')"),
        }
    ).drop(*(name for name in df.columns if name.startswith("_")))


def has_large_parent(table: Table, stored: Tables) -> bool:
    """Return whether the table references a parent with too many keys to broadcast."""
    parents = (TABLES[field.parent] for field in constraints.get_foreign_keys(table))
    return not all(
        is_broadcastable(stored[parent].select(parent.key)) for parent in parents
    )


def is_invalid() -> Column:
    """Return a predicate for validated records that are rejected or violate a constraint."""
    return F.expr(f"{REJECTION_COLUMN} IS NOT NULL OR {FAULTS_COLUMN} IS NOT NULL")


def cascade_unique_violations(
    validated_df: DataFrame, table: Table, field: Field, stored: Tables
) -> DataFrame:
    """Flag rows whose unique value is still held by a stored row with a quarantined update.

    A flagged row retains its own stored value, which may block another row in turn. These
    dependency chains are traversed by pointer doubling, so even long ones take few iterations.
    """
    valid_df = validated_df.filter(~is_invalid())
    stored_values = stored[table].selectExpr(f"{table.key} AS holder", field.name)
    incoming_values = valid_df.selectExpr(f"{table.key} AS taker", field.name)
    edges = materialize(
        incoming_values.join(stored_values, field.name).filter("taker != holder"),
        "needs",
    )
    edges = edges.drop(field.name)
    blocked_ids = edges.select("taker").limit(0)
    newly_blocked = edges.join(
        valid_df.selectExpr(f"{table.key} AS holder"), "holder", "left_anti"
    )
    while not newly_blocked.isEmpty():
        blocked_ids = materialize(
            blocked_ids.union(newly_blocked.select("taker")).distinct(), "stopped"
        )
        newly_blocked = edges.join(blocked_ids.toDF("holder"), "holder").join(
            blocked_ids, "taker", "left_anti"
        )
        two_hop_edges = edges.toDF("taker", "via").join(
            edges.toDF("via", "holder"), "via"
        )
        edges = materialize(two_hop_edges.select("taker", "holder").distinct(), "needs")
    violations = blocked_ids.selectExpr(
        f"taker AS {table.key}", f"'{field.name}: not_unique' AS _fault"
    )
    marked_df = lookup_join(validated_df, violations, [table.key])
    return marked_df.withColumn(
        FAULTS_COLUMN, F.coalesce(FAULTS_COLUMN, "_fault")
    ).drop("_fault")


def _find_unique_conflicts(
    standardized_df: DataFrame, table: Table, field: Field, stored: Tables
) -> DataFrame:
    """Return the values that would be duplicated if the whole cleaned file were merged.

    Checking the merged result instead of each row lets two prescribers swap NPIs in one file.
    """
    incoming_df = reject_rows(standardized_df).select(table.key, field.name)
    unchanged_df = (
        stored[table]
        .select(*incoming_df.columns)
        .join(incoming_df, table.key, "left_anti")
    )
    duplicates = constraints.find_duplicate_values(
        incoming_df.unionByName(unchanged_df), field.name
    )
    return duplicates.selectExpr(field.name, f"true AS _shared_{field.name}")


def _format_failed_checks(checks: Iterable[Check]) -> Column:
    labels = [
        f"CASE WHEN {c.failed} THEN '{c.column}: {c.problem}' END" for c in checks
    ]
    return F.expr(f"concat_ws('; ', array({', '.join(labels)}))")
