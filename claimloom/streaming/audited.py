"""Stream claim records into the warehouse with the same validation and auditing as a file load."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.audit.entries import with_key_fields
from claimloom.cleaning.cleaners import RAW
from claimloom.plans.changes import Stamp, prepare_replay
from claimloom.plans.load import build_quarantine_records, get_quarantine_table_name
from claimloom.schema import AUDIT_LOG, CLAIMS, ROW_NO
from claimloom.sources.scratch import COMPACT_CODEC, materialize
from claimloom.sources.store import Snapshot, TableStore
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming.runner import start_stream
from claimloom.validation.gate import is_invalid, validate_records

AUDITED_CLAIMS = "audited_claims"

# Warehouse table that maps each streamed record to the audit entry it produced.
AUDIT_LOG_SOURCES = "audit_log_sources"

_EMPTY_SOURCES_SNAPSHOT = Snapshot("source_row_no bigint, log_id bigint")


def start_audited_claims(
    records: DataFrame,
    warehouse_dir: str,
    get_audit_stamp: Callable[[], Stamp],
    every: str | None = None,
) -> StreamingQuery:
    """Upsert raw claim records, which arrive in ``row_no`` order, into the warehouse's claims.

    Each record is treated as a separate load: it is cleaned, validated against every constraint,
    and then either merged with an audit entry or written to ``quarantine_claims``. Each micro-batch
    commits atomically, with the timestamp and user returned by ``get_audit_stamp``.
    """

    def process_batch(batch_df: DataFrame, store: TableStore) -> dict[str, Snapshot]:
        warehouse = Warehouse(store.spark, store.root)
        stamp = get_audit_stamp()
        validated_df = validate_records(batch_df, CLAIMS, warehouse.tables())
        # Stage the raw values only for records that will be quarantined.
        validated_df = validated_df.withColumn(RAW, F.when(is_invalid(), F.col(RAW)))
        validated_df = materialize(validated_df, "staged", COMPACT_CODEC)
        merge_result = prepare_replay(
            warehouse, CLAIMS, validated_df.filter(~is_invalid()), stamp
        )
        sources_df = merge_result.changed.selectExpr(
            f"{ROW_NO} AS source_row_no", "log_id"
        )
        return merge_result.snapshots | warehouse.write(
            warehouse.appending(AUDIT_LOG_SOURCES, sources_df),
            warehouse.appending(
                get_quarantine_table_name(CLAIMS),
                build_quarantine_records(validated_df, stamp),
            ),
        )

    root = Warehouse(records.sparkSession, warehouse_dir).root
    return start_stream(records, root, {}, process_batch, every)


def read_streamed_audit_entries(warehouse: Warehouse) -> DataFrame:
    """Return the audit entries for streamed records, with key fields extracted as columns."""
    sources_df = warehouse.scan(
        warehouse.snapshots.get(AUDIT_LOG_SOURCES, _EMPTY_SOURCES_SNAPSHOT)
    )
    entries_df = with_key_fields(
        warehouse.read(AUDIT_LOG.name).join(sources_df, "log_id")
    )
    return entries_df.select(
        "source_row_no", *entries_df.drop("source_row_no", "table_name").columns
    )
