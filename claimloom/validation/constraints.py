"""Build constraint checks for typed rows from the declarations in :mod:`claimloom.schema`.

The same checks validate a load, pre-validate a delivery and audit the stored tables. Checks that
determine why a value is null require the original text in the ``raw`` struct.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.cleaning.cleaners import RAW
from claimloom.functions.values import is_number_sql, is_present_sql
from claimloom.operators.joins import is_broadcastable, lookup_join, with_measured_size
from claimloom.operators.reshape import Finding
from claimloom.schema import DATE, TABLES, Field, Table
from claimloom.sources.tables import Tables


class Check(NamedTuple):
    """A constraint on one column. The SQL predicate ``failed`` is true for rows that violate it."""

    column: str
    problem: str
    failed: str

    def finding(self, **details: str) -> Finding:
        return Finding(
            self.column, self.failed, {"problem": f"'{self.problem}'", **details}
        )


def build_required_checks(fields: Iterable[Field]) -> list[Check]:
    return [Check(f.name, "missing", f"{f.name} IS NULL") for f in fields if f.required]


def build_rule_checks(fields: Iterable[Field]) -> list[Check]:
    return [Check(f.name, "breaks_rule", f"NOT ({f.rule})") for f in fields if f.rule]


def build_length_checks(fields: Iterable[Field]) -> list[Check]:
    """Build maximum length checks, in code points. As in SQL, trailing spaces are ignored."""
    return [
        Check(f.name, "too_long", f"length(rtrim({f.name})) > {f.max_length}")
        for f in fields
        if f.max_length
    ]


def build_overflow_checks(fields: Iterable[Field]) -> list[Check]:
    """Build checks for raw numbers that were cast to null because they overflow their type."""
    return [
        _build_null_cause_check(f, "oversized", is_number_sql(f"{RAW}.{f.name}"))
        for f in fields
        if f.is_number
    ]


def build_parse_checks(fields: Iterable[Field]) -> list[Check]:
    """Build checks for unparseable text in numeric and date columns."""

    def build_cause_sql(field: Field) -> str:
        raw_column = f"{RAW}.{field.name}"
        return is_present_sql(raw_column) + (
            f" AND NOT {is_number_sql(raw_column)}" if field.is_number else ""
        )

    parsed_fields = (f for f in fields if f.is_number or f.type == DATE)
    return [
        _build_null_cause_check(f, "unreadable", build_cause_sql(f))
        for f in parsed_fields
    ]


def _build_null_cause_check(field: Field, problem: str, cause_sql: str) -> Check:
    """Check why a value is null. Unlike ``AND``, ``CASE`` skips the raw text of parsed values."""
    return Check(
        field.name, problem, f"CASE WHEN {field.name} IS NULL THEN {cause_sql} END"
    )


def build_foreign_key_checks(
    df: DataFrame, table: Table, parents: Tables
) -> tuple[DataFrame, list[Check]]:
    """Look up every foreign key in ``parents``, whose keys must be unique and non-null.

    Returns ``df`` with marker columns added, and the checks that read them. Null keys pass.

    A large parent is joined only to the distinct keys, at the cost of an extra scan of that column
    of ``df``. The unmatched keys are usually few enough to broadcast, which avoids shuffling the
    wide rows.
    """
    marked_df, checks = df, []
    for field in get_foreign_keys(table):
        parent = TABLES[field.parent]
        marker_column = f"_mark_{field.name}"
        if is_broadcastable(lookup_keys := parents[parent].select(parent.key)):
            is_orphan_sql = f"{field.name} IS NOT NULL AND {marker_column} IS NULL"
        else:
            referenced_keys = (
                df.select(F.col(field.name).alias(parent.key)).dropna().distinct()
            )
            lookup_keys = with_measured_size(
                referenced_keys.join(
                    parents.around(parent, referenced_keys), parent.key, "left_anti"
                )
            )
            is_orphan_sql = marker_column
        lookup_df = lookup_keys.selectExpr(
            f"{parent.key} AS {field.name}", f"true AS {marker_column}"
        )
        marked_df = lookup_join(marked_df, lookup_df, [field.name])
        checks.append(Check(field.name, "unknown_parent", is_orphan_sql))
    return marked_df, checks


def get_foreign_keys(table: Table) -> list[Field]:
    return [field for field in table.fields if field.parent]


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of a column, with their counts in ``occurrences``."""
    return (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
