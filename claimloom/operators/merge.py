"""Upserting a batch into a keyed table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.terms import timestamp_ntz_literal
from claimloom.schema import TIMESTAMP, Field, Table

# Change-tracking columns: the merge action (INSERT, UPDATE, or null if none) and the before image.
ACTION_COLUMN = "action"
BEFORE_COLUMN = "before"


def apply_defaults(batch_df: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """Add table columns missing from ``batch_df`` with their defaults. Explicit nulls are kept."""

    def get_default(field: Field) -> Column:
        return (
            timestamp_ntz_literal(as_of)
            if field.type == TIMESTAMP
            else F.lit(field.default)
        )

    missing_fields = [
        field for field in table.fields if field.name not in batch_df.columns
    ]
    return batch_df.withColumns(
        {field.name: get_default(field).cast(field.type) for field in missing_fields}
    )


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    key: str,
    update_cols: Collection[str],
    only_sent: bool = False,
) -> DataFrame:
    """Insert new keys, update ``update_cols`` for matched keys, and leave the rest unchanged.

    Both inputs must have the target's columns and unique, non-null keys. Nulls in the batch
    overwrite target values. The result adds ``action`` and ``before`` for rows in the batch. With
    ``only_sent``, only those rows are returned.
    """
    in_target = f"stored.{key} IS NOT NULL"
    in_batch = f"sent.{key} IS NOT NULL"
    join_condition = F.expr(f"stored.{key} = sent.{key}")

    def build_merge_expr(name: str) -> str:
        use_batch_value = in_batch if name in update_cols else f"NOT ({in_target})"
        return f"IF({use_batch_value}, sent.{name}, stored.{name}) AS {name}"

    return (
        target_df.alias("stored")
        .join(batch_df.alias("sent"), join_condition, "right" if only_sent else "full")
        .selectExpr(
            *map(build_merge_expr, target_df.columns),
            f"CASE WHEN {in_batch} THEN IF({in_target}, 'UPDATE', 'INSERT') END AS {ACTION_COLUMN}",
            f"CASE WHEN {in_batch} AND {in_target} THEN struct(stored.*) END AS {BEFORE_COLUMN}",
        )
    )


def touch_updated_at(merged_df: DataFrame, as_of: datetime) -> DataFrame:
    """Set ``updated_at`` to ``as_of`` on every upserted row, even if no values changed."""
    updated_at = F.when(
        F.isnotnull(ACTION_COLUMN), timestamp_ntz_literal(as_of)
    ).otherwise(F.col("updated_at"))
    return merged_df.withColumn("updated_at", updated_at)
