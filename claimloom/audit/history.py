"""Reconstruct claim history from the audit log. A claim's entries are ordered by ``log_id``.

The log can be heavily skewed towards one claim, for example when a sender resubmits it in a loop,
so no window here spans all of a claim's entries. Entries are split into *chunks* by ``log_id``
range, which bounds the chunk size because ``log_id`` is unique. Only chunk boundaries are compared
across chunks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.images import read_image
from claimloom.functions.terms import timestamp_ntz_literal
from claimloom.operators.cleaning import dedup_first
from claimloom.operators.joins import lookup_join, with_measured_size
from claimloom.operators.reshape import Finding, explode_findings
from claimloom.schema import CLAIMS
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables

CHUNK_IDS = 1_000_000


def claim_entries(audit_log: DataFrame) -> DataFrame:
    """Filter the audit log to claim entries and rename ``record_id`` to ``claim_id``."""
    entries = audit_log.filter(F.col("table_name") == CLAIMS.name)
    return entries.withColumnRenamed("record_id", "claim_id")


def claims_as_of(tables: Tables, as_of: datetime) -> DataFrame:
    """Return a snapshot of the claims table at ``as_of``, including claims deleted since then.

    Each changed claim is restored from the before image of its first change after ``as_of``.
    """
    later_entries = claim_entries(tables.audit_log).filter(
        F.col("changed_at") > timestamp_ntz_literal(as_of)
    )
    restored = (
        dedup_first(later_entries, ["claim_id"], "log_id")
        .filter("action IN ('UPDATE', 'DELETE')")
        .transform(read_image, "old_values", "old", CLAIMS.fields[1:])
        .select("claim_id", "old.*")
    )
    changed_ids = with_measured_size(later_entries.select("claim_id").distinct())
    unchanged = tables.claims.join(changed_ids, "claim_id", "left_anti")
    created_at = F.col("created_at")
    return unchanged.unionByName(restored).filter(
        created_at.isNull() | (created_at <= timestamp_ntz_literal(as_of))
    )


def field_changes(audit_log: DataFrame) -> DataFrame:
    """Return one row per claim update and changed column, with old and new values as strings.

    Images are compared as typed values, so differences in key order, whitespace and number
    formatting (``5.0`` vs. ``5.00``) are ignored.
    """
    compare_columns = [name for name in CLAIMS.data_columns if name != CLAIMS.key]
    fields = [CLAIMS.field(name) for name in compare_columns]
    updates = (
        claim_entries(audit_log)
        .filter("action = 'UPDATE'")
        .transform(read_image, "old_values", "old", fields)
        .transform(read_image, "new_values", "new", fields)
    )
    differences = (
        Finding(
            name,
            f"NOT old.{name} <=> new.{name}",
            {"old_value": f"string(old.{name})", "new_value": f"string(new.{name})"},
        )
        for name in compare_columns
    )
    audit_columns = ["claim_id", "changed_by", "changed_at"]
    return explode_findings(updates, ["log_id", *audit_columns], differences).select(
        "log_id", "column_name", *audit_columns, "old_value", "new_value"
    )


def status_history(audit_log: DataFrame, chunk_size: int = CHUNK_IDS) -> DataFrame:
    """Return one row per claim and period of unchanged status, numbered from 1.

    Deletions get the status ``Deleted``. ``valid_to`` and ``next_status`` come from the next
    period and are null for the last one.
    """
    runs = materialize(_status_runs(audit_log, chunk_size), "status-runs")
    is_boundary_run = F.expr("run_no IN (1, run_count)")

    # A chunk's first run may continue the last run of the previous chunk. The chunk's last run is
    # run_no - 1 periods after its first.
    claim_window = Window.partitionBy("claim_id").orderBy("chunk", "run_no")
    status = F.struct("start.claim_status")
    period_increment = (
        F.when(F.col("run_no") > 1, F.col("run_no") - 1)
        .when(F.lag(status).over(claim_window) == status, 0)
        .otherwise(1)
    )
    boundary_runs = (
        runs.filter(is_boundary_run)
        .withColumn("new_periods", period_increment)
        .withColumn("period_no", F.sum("new_periods").over(claim_window))
    )
    next_period_start = F.lead("start").over(
        Window.partitionBy("claim_id").orderBy("period_no")
    )
    boundary_periods = (
        boundary_runs.groupBy("claim_id", "period_no")
        .agg(
            F.min_by("start", "chunk").alias("start"),
            F.max_by("next", "chunk").alias("next"),
            F.sum("entry_count").alias("entry_count"),
        )
        .withColumn("next", F.coalesce("next", next_period_start))
    )

    # Interior runs are already complete periods and only need a period number.
    first_periods = boundary_runs.filter("run_no = 1 AND run_count > 2").select(
        "claim_id", "chunk", "period_no"
    )
    interior_periods = (
        lookup_join(
            runs.filter(~is_boundary_run), first_periods, ["claim_id", "chunk"], "inner"
        )
        .withColumn("period_no", F.expr("period_no + run_no - 1"))
        .select(*boundary_periods.columns)
    )
    return boundary_periods.unionByName(interior_periods).selectExpr(
        "claim_id",
        "int(period_no) AS period_no",
        "start.claim_status",
        "start.changed_at AS valid_from",
        "next.changed_at AS valid_to",
        "next.claim_status AS next_status",
        "entry_count",
    )


def reconcile(tables: Tables, chunk_size: int = CHUNK_IDS) -> DataFrame:
    """Reconcile the audit log with the claims table, returning one row per claim and finding.

    - ``broken_chain``: an entry's before image differs from the previous entry's after image.
    - ``stale_image``: the latest after image differs from the stored row.
    - ``missing_row``: the latest entry is not a deletion, but the claim is not in the table.
    - ``undeleted_row``: the latest entry is a deletion, but the claim is still in the table.
    - ``unlogged``: the claim has no entry, although it was written after logging began.
    """
    log_start = claim_entries(tables.audit_log).agg(F.min("changed_at")).scalar()
    stored_claims = tables.claims.select(
        "claim_id", F.struct(*CLAIMS.columns).alias("stored")
    )
    conditions = {
        "broken_chain": F.col("broken"),
        "stale_image": F.expr("action <> 'DELETE' AND new <> stored"),
        "missing_row": F.expr("action <> 'DELETE' AND stored IS NULL"),
        "undeleted_row": F.expr("action = 'DELETE' AND stored IS NOT NULL"),
        "unlogged": F.isnull("log_id") & (F.col("stored.updated_at") >= log_start),
    }
    net_changes = (
        _with_chunk_id(tables.audit_log, chunk_size)
        .transform(read_image, "old_values", "old", CLAIMS.fields)
        .transform(read_image, "new_values", "new", CLAIMS.fields)
        .withColumn("broken", F.lit(False))
        .transform(_merge_changes, "claim_id", "chunk")
        .transform(_merge_changes, "claim_id")
    )
    return (
        net_changes.join(stored_claims, "claim_id", "full")
        .select(
            "claim_id",
            "log_id",
            *(cond.alias(name) for name, cond in conditions.items()),
        )
        .unpivot(["claim_id", "log_id"], None, "finding", "holds")
        .filter("holds")
        .selectExpr("claim_id", "finding", "log_id AS last_log_id")
    )


def _with_chunk_id(audit_log: DataFrame, chunk_size: int) -> DataFrame:
    return claim_entries(audit_log).withColumn(
        "chunk", F.expr(f"log_id DIV {chunk_size}")
    )


def _status_runs(audit_log: DataFrame, chunk_size: int) -> DataFrame:
    """Find runs of consecutive entries with the same status within each claim and chunk.

    ``start`` holds the run's status and start time; ``next`` holds those of the following run.
    """
    chunk_window = Window.partitionBy("claim_id", "chunk")
    ordered_window = chunk_window.orderBy("log_id")
    # Wrap the status in a struct so that two null statuses compare equal, while a null status
    # still differs from the null that lag() returns when there is no previous entry.
    status = F.struct("claim_status")
    run_start = F.struct("claim_status", "changed_at")
    next_entry_no = F.coalesce(
        F.lead("entry_no").over(ordered_window), F.col("entries") + 1
    )
    return (
        _with_chunk_id(audit_log, chunk_size)
        .transform(read_image, "new_values", "new", [CLAIMS.field("claim_status")])
        .withColumn(
            "claim_status", F.expr("IF(action = 'DELETE', 'Deleted', new.claim_status)")
        )
        .withColumns(
            {
                "entry_no": F.row_number().over(ordered_window),
                "entries": F.count("*").over(chunk_window),
                "repeats": F.lag(status).over(ordered_window).eqNullSafe(status),
            }
        )
        .filter("NOT repeats")
        .select(
            "claim_id",
            "chunk",
            F.row_number().over(ordered_window).alias("run_no"),
            F.count("*").over(chunk_window).alias("run_count"),
            run_start.alias("start"),
            F.lead(run_start).over(ordered_window).alias("next"),
            (next_entry_no - F.col("entry_no")).alias("entry_count"),
        )
    )


def _merge_changes(links: DataFrame, *keys: str) -> DataFrame:
    """Collapse each group into one net change, from first before image to last after image.

    ``broken`` is true if any change's before image differs from the previous change's after image.
    """
    previous_image = F.lag("new").over(Window.partitionBy(*keys).orderBy("log_id"))
    has_gap = F.coalesce(previous_image != F.col("old"), F.lit(False))
    return (
        links.withColumn("broken", F.col("broken") | has_gap)
        .groupBy(*keys)
        .agg(
            F.bool_or("broken").alias("broken"),
            F.min_by("old", "log_id").alias("old"),
            F.max_by("new", "log_id").alias("new"),
            F.max_by("action", "log_id").alias("action"),
            F.max("log_id").alias("log_id"),
        )
    )
