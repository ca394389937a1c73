"""Build audit log entries from changed rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.images import read_image, serialize_image
from claimloom.functions.terms import timestamp_ntz_literal
from claimloom.operators.merge import ACTION_COLUMN, BEFORE_COLUMN
from claimloom.schema import CLAIMS, Table


def audit_changes(
    changes: DataFrame,
    table: Table,
    log_id: Column,
    changed_by: str,
    changed_at: datetime,
) -> DataFrame:
    """Build one audit entry per row of ``changes``, including no-op updates.

    ``changes`` is the output of a merge: the table's columns plus ``action`` and ``before``.
    """
    after_image = F.when(F.col(ACTION_COLUMN) != "DELETE", F.struct(*table.columns))
    return changes.select(
        log_id.alias("log_id"),
        F.lit(table.name).alias("table_name"),
        F.col(table.key).alias("record_id"),
        ACTION_COLUMN,
        F.lit(changed_by).alias("changed_by"),
        timestamp_ntz_literal(changed_at).alias("changed_at"),
        serialize_image(F.col(BEFORE_COLUMN)).alias("old_values"),
        serialize_image(after_image).alias("new_values"),
    )


def with_key_fields(entries: DataFrame) -> DataFrame:
    """Add claim status, paid amount and timestamp columns from the before and after images."""
    field_names = ("claim_status", "paid_amount_usd", "created_at", "updated_at")
    fields = [CLAIMS.field(name) for name in field_names]
    return (
        entries.transform(read_image, "old_values", "old", fields)
        .transform(read_image, "new_values", "new", fields)
        .selectExpr(
            *entries.columns,
            "old.claim_status AS old_status",
            "new.claim_status AS new_status",
            "old.paid_amount_usd AS old_paid_usd",
            "new.paid_amount_usd AS new_paid_usd",
            "new.created_at AS new_created_at",
            "old.updated_at AS old_updated_at",
            "new.updated_at AS new_updated_at",
        )
    )
