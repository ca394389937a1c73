"""Start streaming jobs by name, given a feed directory and a warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimloom.plans.changes import Stamp
from claimloom.schema import AUDIT_LOG, CLAIMS, DISPENSING_EVENTS
from claimloom.sources.tables import Tables
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming import audited, claims, dispensing, orders
from claimloom.streaming.runner import FILES_PER_BATCH, read_feed

# Every job except the first is named after the table it maintains.
JOBS = (
    audited.AUDITED_CLAIMS,
    claims.CURRENT_CLAIMS,
    claims.THERAPY_MONTHLY_TREND,
    claims.PAID_LEDGER,
    dispensing.LATE_DELIVERIES,
    dispensing.PATIENT_ADHERENCE,
    orders.ORDER_TRACKING,
)


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and state options for a streaming job.

    Attributes:
        every: A trigger interval such as ``"5 minutes"``. If unset, the job processes the available
            data and stops.
        state_partitions: Number of state store partitions for the two aggregation jobs. Each
            partition writes a file per micro-batch and the state is small, so this can be far below
            the default, which is the session's number of shuffle partitions. It cannot be changed
            after the query's first start.
    """

    every: str | None = None
    files_per_batch: int = FILES_PER_BATCH
    state_partitions: int | None = None


def start_job(
    spark: SparkSession,
    job: str,
    feed_dir: str,
    warehouse_dir: str,
    out_dir: str | None,
    options: Pace = Pace(),
    stamp: Callable[[], Stamp] = Stamp.now,
) -> StreamingQuery:
    """Start a streaming job, or resume it from its checkpoint.

    ``audited_claims`` writes to the warehouse. The other jobs use it only for lookups and write to
    ``out_dir``. ``order_tracking`` reads the ``claims`` and ``dispensing_events`` subdirectories.
    """
    if job not in JOBS or (out_dir is None) != (job == audited.AUDITED_CLAIMS):
        raise ValueError(
            f"Choose one of {JOBS}, with an output folder for all but the first."
        )

    def read_stream(
        ddl: str, session: SparkSession = spark, path: str = feed_dir
    ) -> DataFrame:
        return read_feed(session, path, ddl, options.files_per_batch)

    def read_stateful_stream(ddl: str) -> DataFrame:
        return read_stream(ddl, _with_state_partitions(spark, options.state_partitions))

    def load_lookup_tables() -> Tables:
        return Warehouse(spark, warehouse_dir).tables()

    trigger_interval = options.every
    events_ddl = DISPENSING_EVENTS.ddl
    match job:
        case audited.AUDITED_CLAIMS:
            # Files that arrive together are unordered, so each batch reads all available files.
            raw_claims = spark.readStream.schema(CLAIMS.raw_ddl).parquet(feed_dir)
            return audited.start_audited_claims(
                raw_claims, warehouse_dir, stamp, trigger_interval
            )
        case claims.CURRENT_CLAIMS:
            snapshot = Warehouse(spark, warehouse_dir).snapshots[CLAIMS.name]
            return claims.start_claim_upserts(
                read_stream(CLAIMS.raw_ddl), out_dir, snapshot, trigger_interval
            )
        case claims.THERAPY_MONTHLY_TREND:
            stream = read_stateful_stream(CLAIMS.ddl)
            return claims.start_therapy_monthly_trend(
                stream, load_lookup_tables, out_dir, trigger_interval
            )
        case claims.PAID_LEDGER:
            return claims.start_paid_ledger(
                read_stateful_stream(AUDIT_LOG.ddl), out_dir, trigger_interval
            )
        case dispensing.LATE_DELIVERIES:
            return dispensing.start_late_deliveries(
                read_stream(events_ddl),
                load_lookup_tables,
                out_dir,
                every=trigger_interval,
            )
        case dispensing.PATIENT_ADHERENCE:
            return dispensing.start_patient_adherence(
                read_stream(events_ddl),
                load_lookup_tables,
                out_dir,
                every=trigger_interval,
            )
        case _:
            streams = (
                read_stream(t.ddl, path=f"{feed_dir}/{t.name}")
                for t in (CLAIMS, DISPENSING_EVENTS)
            )
            return orders.start_order_tracking(*streams, out_dir, trigger_interval)


def _with_state_partitions(
    spark: SparkSession, num_partitions: int | None
) -> SparkSession:
    """Clone the session with the given shuffle partition count, leaving the original unchanged."""
    if num_partitions is None:
        return spark
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session
