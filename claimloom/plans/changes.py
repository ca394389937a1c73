"""Warehouse upserts and deletes, committed atomically with their audit entries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from claimloom.audit.entries import audit_changes
from claimloom.functions.terms import timestamp_ntz_literal
from claimloom.operators.joins import lookup_join, with_measured_size
from claimloom.operators.key_filter import (
    should_split,
    no_split,
    build_key_splitter,
    build_duplicate_key_splitter,
)
from claimloom.operators.merge import (
    ACTION_COLUMN,
    BEFORE_COLUMN,
    apply_defaults,
    touch_updated_at,
    upsert,
)
from claimloom.operators.ranking import rank_rows
from claimloom.schema import AUDIT_LOG, CLAIMS, ROW_NO, Table
from claimloom.sources.scratch import COMPACT_CODEC, materialize
from claimloom.sources.store import Change, KeyLookupResult, Snapshot
from claimloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Stamp:
    """The timestamp and user of a change. Passed explicitly to keep jobs reproducible."""

    at: datetime
    by: str = "svc_loader"

    @classmethod
    def now(cls) -> Stamp:
        return cls(datetime.now(UTC))


@dataclass(frozen=True)
class PreparedMerge:
    """An upsert that has been written but not yet committed.

    Attributes:
        changed: The merged batch rows, with ``action`` and ``before`` columns.
        snapshots: The snapshots to commit, keyed by table name.
        rows_inserted: Number of inserted rows, if counted while writing the audit entries.
    """

    changed: DataFrame
    snapshots: dict[str, Snapshot]
    rows_inserted: int | None = None


def upsert_table(
    warehouse: Warehouse, table: Table, batch: DataFrame, stamp: Stamp
) -> None:
    """Atomically upsert ``batch`` into a table. The caller must validate constraints.

    The batch must have one row per key; rows with a null key are ignored. Columns missing from the
    batch take their defaults on insert and keep their existing values on update.
    """
    batch = materialize(batch, "batch", COMPACT_CODEC)
    warehouse.commit(prepare_upsert(warehouse, table, batch, stamp).snapshots)


def prepare_upsert(
    warehouse: Warehouse,
    table: Table,
    batch: DataFrame,
    stamp: Stamp,
    *extra_changes: Change,
    rows_sent: int | None = None,
) -> PreparedMerge:
    """Write an upsert (see :func:`upsert_table`) and ``extra_changes`` without committing.

    The batch is read multiple times but merged once. Only the table's own columns are written to
    its files. Pass the batch's row count as ``rows_sent`` to avoid an extra count.
    """
    source_df = batch.filter(F.isnotnull(table.key))
    lookup = warehouse.locate(table.name, source_df.select(table.key), rows_sent)
    joined, new_rows = _merge_batch(lookup, table, source_df, stamp)
    if table.audited:
        # Reuse the join for the table and audit log writes. Both read new rows from the batch.
        joined = materialize(joined, "merged", COMPACT_CODEC)
    merged = joined.union(new_rows)
    changed = merged.filter(F.isnotnull(ACTION_COLUMN))
    rewrite = _build_rewrite_change(lookup, table, merged)
    if not table.audited:
        return PreparedMerge(changed, warehouse.write(rewrite, *extra_changes))
    # There is no shuffle between this metric and the log write, so retried tasks are counted once.
    insert_metrics = Observation()
    observed = changed.observe(
        insert_metrics, F.count_if(F.col(ACTION_COLUMN) == "INSERT").alias("rows")
    )
    snapshots = warehouse.write(
        rewrite,
        _build_audit_log_change(warehouse, table, observed, stamp),
        *extra_changes,
    )
    return PreparedMerge(changed, snapshots, insert_metrics.get["rows"])


def prepare_replay(
    warehouse: Warehouse, table: Table, records: DataFrame, stamp: Stamp
) -> PreparedMerge:
    """Prepare a full-row upsert of an audited table, as if applied one by one in ``row_no`` order.

    Every record gets an audit entry. For duplicate keys, each entry's before image is the previous
    entry's after image. ``changed`` also includes ``log_id``. Records are ordered with a
    distributed sort, so a key may repeat any number of times.
    """
    lookup = warehouse.locate(table.name, records.select(table.key))
    replayed = materialize(
        _replay_records(lookup, table, records, stamp), "replayed", COMPACT_CODEC
    )
    changed = (
        replayed.filter(F.isnotnull(ACTION_COLUMN))
        .withColumn("log_id", _get_max_log_id(warehouse) + F.col("position"))
        .select(ROW_NO, "log_id", *table.columns, ACTION_COLUMN, BEFORE_COLUMN)
    )
    entries = audit_changes(changed, table, F.col("log_id"), stamp.by, stamp.at)
    log_change = warehouse.appending(AUDIT_LOG.name, entries)
    latest = replayed.filter("is_latest")
    return PreparedMerge(
        changed,
        warehouse.write(_build_rewrite_change(lookup, table, latest), log_change),
    )


def delete_claims(warehouse: Warehouse, requests: DataFrame, stamp: Stamp) -> DataFrame:
    """Delete the claims whose ``claim_id`` is in ``requests`` and write their audit entries.

    Each id is evaluated independently. Returns its ``event_count`` and ``outcome``: ``refused`` if
    a dispensing event references the claim, ``not_found`` if it does not exist, else ``deleted``.
    """
    tables = warehouse.tables()
    requested_ids = with_measured_size(requests.select("claim_id").dropna().distinct())

    def count_matches(df: DataFrame, output_col: str) -> DataFrame:
        matches = lookup_join(df, requested_ids, ["claim_id"], "left_semi")
        return matches.groupBy("claim_id").agg(F.count("*").alias(output_col))

    outcome = (
        F.when(F.col("stored") == 0, "not_found")
        .when(F.col("event_count") > 0, "refused")
        .otherwise("deleted")
    )
    outcomes = materialize(
        requested_ids.join(count_matches(tables.claims, "stored"), "claim_id", "left")
        .join(
            count_matches(tables.dispensing_events, "event_count"), "claim_id", "left"
        )
        .fillna(0)
        .select("claim_id", "event_count", outcome.alias("outcome")),
        "deletions",
    )

    ids_to_delete = outcomes.filter("outcome = 'deleted'").select("claim_id")
    lookup = warehouse.locate(CLAIMS.name, ids_to_delete)
    remaining = lookup.rows.join(ids_to_delete, "claim_id", "left_anti")
    deleted = lookup.rows.join(ids_to_delete, "claim_id", "left_semi").withColumns(
        {ACTION_COLUMN: F.lit("DELETE"), BEFORE_COLUMN: F.struct(*CLAIMS.columns)}
    )
    warehouse.apply(
        lookup.replaced_by(remaining, CLAIMS.sort_by),
        _build_audit_log_change(warehouse, CLAIMS, deleted, stamp),
    )
    return outcomes


def _merge_batch(
    lookup: KeyLookupResult, table: Table, source_df: DataFrame, stamp: Stamp
) -> tuple[DataFrame, DataFrame]:
    """Return the looked-up rows merged with the batch, and the new rows that bypass that join."""
    columns = [name for name in table.data_columns if name in source_df.columns]
    batch = apply_defaults(source_df.select(*columns), table, stamp.at)
    existing_keys = lookup.rows.select(table.key)
    split = (
        build_key_splitter(with_measured_size(existing_keys))
        if should_split(batch)
        else no_split
    )
    update_candidates, new_rows = split(batch)
    joined = upsert(lookup.rows, update_candidates, table.key, columns)
    new_rows = upsert(
        lookup.rows.limit(0), new_rows, table.key, columns, only_sent=True
    )
    if "updated_at" in table.columns:
        return touch_updated_at(joined, stamp.at), touch_updated_at(new_rows, stamp.at)
    return joined, new_rows


def _replay_records(
    lookup: KeyLookupResult, table: Table, records: DataFrame, stamp: Stamp
) -> DataFrame:
    """Return the row version produced by each record, plus the unmatched rows from ``lookup``.

    Only records with duplicate keys are joined to their previous and next records. They are
    left-joined to the stored rows, which lets Spark split a skewed key.
    """
    key = table.key
    join_keys = [table.key, "position"]
    ranked = rank_rows(records.select(ROW_NO, *table.data_columns), [], [key, ROW_NO])
    ranked = ranked.select(
        *join_keys, ROW_NO, F.struct(*table.data_columns).alias("sent")
    )
    split = build_duplicate_key_splitter(records, [key])
    source_duplicates, source_unique = split(ranked)
    stored = lookup.rows.select(key, F.struct(*table.columns).alias("stored"))
    stored_for_duplicates, stored_for_unique = split(stored)
    previous = source_duplicates.selectExpr(
        key, "position + 1 AS position", "sent AS previous"
    )
    following = source_duplicates.selectExpr(
        key, "position - 1 AS position", "true AS is_followed"
    )
    with_adjacent = source_duplicates.join(previous, join_keys, "left").join(
        following, join_keys, "left"
    )
    joined = (
        with_adjacent.join(stored_for_duplicates, key, "left")
        .unionByName(
            stored_for_duplicates.join(source_duplicates, key, "left_anti"),
            allowMissingColumns=True,
        )
        .unionByName(
            source_unique.join(stored_for_unique, key, "full"), allowMissingColumns=True
        )
    )

    def build_row_image(struct_col: str) -> Column:
        now = timestamp_ntz_literal(stamp.at)
        created_at = F.when(F.isnull("stored"), now).otherwise(
            F.col("stored.created_at")
        )
        timestamps = {"created_at": created_at, "updated_at": now}
        fields = (
            timestamps.get(name, F.col(f"{struct_col}.{name}")).alias(name)
            for name in table.columns
        )
        return F.when(F.isnotnull(struct_col), F.struct(*fields)).otherwise(
            F.col("stored")
        )

    in_source = F.isnotnull("sent")
    action = F.when(
        in_source, F.expr(f"IF({BEFORE_COLUMN} IS NULL, 'INSERT', 'UPDATE')")
    )
    return (
        joined.withColumn("after", build_row_image("sent"))
        .withColumn(BEFORE_COLUMN, F.when(in_source, build_row_image("previous")))
        .withColumns({ACTION_COLUMN: action, "is_latest": F.isnull("is_followed")})
        .select(
            ROW_NO, "position", "after.*", ACTION_COLUMN, BEFORE_COLUMN, "is_latest"
        )
    )


def _build_rewrite_change(
    lookup: KeyLookupResult, table: Table, merged: DataFrame
) -> Change:
    return lookup.replaced_by(merged.select(*table.columns), table.sort_by)


def _get_max_log_id(warehouse: Warehouse) -> Column:
    """Return the maximum ``log_id``, or 0. Ids only increase, so it is in the latest append."""
    log_snapshot = warehouse.snapshots[AUDIT_LOG.name]
    entries = warehouse.scan(Snapshot(log_snapshot.ddl, [log_snapshot.paths[-1:]]))
    if not log_snapshot.appends or entries.isEmpty():
        entries = warehouse.scan(log_snapshot)
    return entries.agg(F.coalesce(F.max("log_id"), F.lit(0))).scalar()


def _build_audit_log_change(
    warehouse: Warehouse, table: Table, changed: DataFrame, stamp: Stamp
) -> Change:
    """Build the audit log append for ``changed``.

    New ids are unique and exceed all existing ids. They have gaps, as they are generated per task.
    """
    log_id = _get_max_log_id(warehouse) + 1 + F.monotonically_increasing_id()
    entries = audit_changes(changed, table, log_id, stamp.by, stamp.at)
    return warehouse.appending(AUDIT_LOG.name, entries)
