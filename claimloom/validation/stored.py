"""Audit the constraints of stored tables, for data that bypassed load validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import lookup_join
from claimloom.operators.reshape import explode_findings, union_all
from claimloom.schema import TABLES, Table
from claimloom.sources.tables import Tables
from claimloom.validation import constraints


def check_warehouse(tables: Tables) -> DataFrame:
    """Return one row per stored record and violated constraint; empty for a valid warehouse.

    The columns are ``table_name``, ``record_id``, ``column_name`` and ``problem``. A duplicate
    primary key is reported once.
    """
    return union_all(
        _find_violations(tables, table).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in TABLES.values()
    )


def _find_violations(tables: Tables, table: Table) -> DataFrame:
    record_id_sql = f"string({table.key}) AS record_id"

    def find_unique_violations(column: str) -> DataFrame:
        duplicates = constraints.find_duplicate_values(tables[table], column)
        if column != table.key:
            duplicates = lookup_join(tables[table], duplicates, [column], "left_semi")
        return duplicates.selectExpr(
            record_id_sql, f"'{column}' AS column_name", "'not_unique' AS problem"
        )

    parents = Tables(
        lambda parent: tables[parent].select(parent.key).dropna().distinct()
    )
    marked_df, checks = constraints.build_foreign_key_checks(
        tables[table], table, parents
    )
    checks += constraints.build_required_checks(table.fields)
    checks += constraints.build_length_checks(table.fields)
    checks += constraints.build_rule_checks(table.fields)
    violations = explode_findings(
        marked_df, [record_id_sql], (check.finding() for check in checks)
    )
    unique_columns = [
        table.key,
        *(field.name for field in table.fields if field.unique),
    ]
    return union_all([violations, *map(find_unique_violations, unique_columns)])
