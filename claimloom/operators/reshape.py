"""Small reshaping helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame


class Finding(NamedTuple):
    """A check on ``column`` that reports the named ``details`` for rows matching ``condition``.

    ``condition`` and the values of ``details`` are SQL expressions.
    """

    column: str
    condition: str
    details: Mapping[str, str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def explode_findings(
    df: DataFrame, select_exprs: Iterable[str], findings: Iterable[Finding]
) -> DataFrame:
    """Return one row per input row and matching finding, in a single scan with no shuffle.

    The output columns are ``select_exprs``, then ``column_name``, then the detail fields.
    """

    def build_finding_sql(
        column: str, condition: str, details: Mapping[str, str]
    ) -> str:
        fields = [
            f"'{column}' AS column_name",
            *(f"{sql} AS {alias}" for alias, sql in details.items()),
        ]
        return f"CASE WHEN {condition} THEN struct({', '.join(fields)}) END"

    findings_sql = ", ".join(build_finding_sql(*finding) for finding in findings)
    return df.selectExpr(*select_exprs, f"inline(array({findings_sql}))").filter(
        "column_name IS NOT NULL"
    )
