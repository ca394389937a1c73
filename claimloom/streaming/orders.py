"""Track the current status of each order from independent claim and shipment streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.measures import sum_or_zero
from claimloom.sources.scratch import materialize
from claimloom.sources.store import Snapshot, TableStore
from claimloom.streaming.runner import start_stream

ORDER_TRACKING = "order_tracking"

# State columns needed for incremental aggregation, in addition to the user-facing columns.
INTERNAL_COLUMNS = ("claim", "unshipped_events", "last_delivery_date")

_COUNT_COLUMNS = ("event_count", "open_events", "unshipped_events")
_STAGE_SQL = """CASE
    WHEN claim IS NULL THEN 'awaiting_claim'
    WHEN event_count = 0 THEN 'not_dispensed'
    WHEN open_events = 0 THEN 'delivered'
    WHEN unshipped_events = 0 THEN 'in_transit'
    ELSE 'preparing'
END"""


def start_order_tracking(
    claims: DataFrame, events: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts one ``order_tracking`` row per claim id seen on either input.

    A stream-stream join would need unbounded state on both sides, since an event may precede its
    claim by any length of time. Instead, both streams feed an order-independent aggregate. If a
    claim arrives more than once, the version with the latest ``updated_at`` is kept.
    """
    claim = F.struct("updated_at", "patient_id", "claim_status", "service_date").alias(
        "claim"
    )
    shipments = events.selectExpr(
        "claim_id",
        "1L AS event_count",
        "bigint(delivery_date IS NULL) AS open_events",
        "bigint(delivery_date IS NULL AND ship_date IS NULL) AS unshipped_events",
        "delivery_date AS last_delivery_date",
    )
    updates = claims.select("claim_id", claim).unionByName(
        shipments, allowMissingColumns=True
    )

    def upsert_batch(batch_df: DataFrame, store: TableStore) -> dict[str, Snapshot]:
        batch_df = materialize(batch_df, "orders")
        existing = store.locate(ORDER_TRACKING, batch_df.select("claim_id"))
        merged_df = _aggregate_by_claim(
            existing.rows.select(*batch_df.columns).unionByName(batch_df)
        )
        return store.write(existing.replaced_by(merged_df))

    return start_stream(
        updates,
        root,
        {ORDER_TRACKING: Snapshot.like(_aggregate_by_claim(updates))},
        upsert_batch,
        trigger_interval,
    )


def _aggregate_by_claim(updates: DataFrame) -> DataFrame:
    days_to_complete_sql = (
        "IF(open_events = 0, datediff(last_delivery_date, claim.service_date), NULL)"
    )
    return (
        updates.groupBy("claim_id")
        .agg(
            F.max("claim").alias("claim"),
            F.max("last_delivery_date").alias("last_delivery_date"),
            *(sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .selectExpr(
            "claim_id",
            "claim.patient_id",
            "claim.claim_status",
            f"{_STAGE_SQL} AS stage",
            "event_count",
            "open_events",
            f"{days_to_complete_sql} AS days_to_complete",
            *INTERNAL_COLUMNS,
        )
    )
