"""Streaming jobs match their batch results despite restarts and injected failures."""

from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from claimloom.audit.history import reconcile
from claimloom.plans.changes import Stamp, upsert_table
from claimloom.reports.spend import therapy_monthly_trend
from claimloom.schema import AUDIT_LOG, CLAIMS, DELIVERED_TABLES, DISPENSING_EVENTS
from claimloom.session import build_session
from claimloom.sources.folders import read_stored_tables
from claimloom.sources.store import PARTITION_BYTES_CONF, Snapshot, TableStore
from claimloom.sources.warehouse import Warehouse, init_warehouse, read_table
from claimloom.specs import load_spec
from claimloom.streaming import audited, claims, dispensing, orders
from claimloom.streaming.jobs import Pace, start_job
from claimloom.streaming.runner import read_feed
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_dict_rows,
    raw,
    run_sql,
    settings,
    shown,
    stored,
)

EARLIER = Stamp(datetime(2025, 1, 1))
NOW = Stamp(datetime(2025, 7, 1))


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create a warehouse with one valid row per table at the store path ``run_roughly`` uses."""
    new_warehouse = init_warehouse(spark, str(tmp_path / "store"))
    for table in DELIVERED_TABLES:
        upsert_table(new_warehouse, table, stored(spark, table, [{}]), EARLIER)
    return new_warehouse


@pytest.fixture
def tables(spark, awkward_dir):
    return read_stored_tables(spark, awkward_dir)


@pytest.fixture
def run_roughly(spark, tmp_path, monkeypatch):
    """Stream rows from three files, failing the job once before a commit and once just after."""
    feed_dir = tmp_path / "feed"
    root = str(tmp_path / "store")
    original_commit = TableStore.commit

    def fail_before_commit(*_):
        raise ConnectionError("lost")

    def fail_after_commit(*args):
        original_commit(*args)
        raise ConnectionError("lost")

    def run(df, ddl, start_query):
        def process_available_files():
            start_query(
                read_feed(spark, str(feed_dir), ddl, files_per_batch=1), root
            ).awaitTermination()

        def write_part(part):
            pq.write_table(df.toArrow()[part::3], feed_dir / f"{part}.parquet")

        feed_dir.mkdir()
        write_part(0)
        process_available_files()
        write_part(1)
        for failing_commit in (fail_before_commit, fail_after_commit):
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(TableStore, "commit", failing_commit)
                process_available_files()
        write_part(2)
        process_available_files()
        store = TableStore(spark, root)
        assert store.last_batch_id == 2
        return store

    return run


def test_upsert_keeps_highest_valid_row_no_regardless_of_arrival_order(
    spark, tmp_path, run_roughly
):
    seed_path = str(tmp_path / "claims.parquet")
    stored(
        spark, CLAIMS, make_dict_rows("claim_id", ("A",), ("B",), ("C",))
    ).write.parquet(seed_path)
    seed_files = sorted(Path(seed_path).iterdir())
    records = make_dict_rows(
        "claim_id claim_status diagnosis_code days_supply",
        ("D", "Pending", "first", "30"),
        ("A", "Pending", "too old", "30"),
        ("D", " Denied", "second", "45"),
        ("A", "Reversed", "N/A", "60.7"),
        ("B", "Void", "rejected", "30"),
        ("null", "Approved", "no id", "30"),
    )
    store = run_roughly(
        raw(spark, CLAIMS, records),
        CLAIMS.raw_ddl,
        lambda stream, root: claims.start_claim_upserts(
            stream, root, Snapshot("", [[seed_path]])
        ),
    )
    columns = "claim_id claim_status diagnosis_code days_supply denial_reason source_row_no".split()
    assert sorted(shown(store.read(claims.CURRENT_CLAIMS), *columns)) == [
        ("A", "Reversed", None, 60, None, 4),
        ("B", "Approved", "X1", 30, None, None),
        ("C", "Approved", "X1", 30, None, None),
        ("D", "Denied", "second", 30, "Unspecified", 3),
    ]
    assert sorted(
        shown(store.read(claims.REJECTED_RECORDS), "row_no", "reason", "claim_id")
    ) == [
        (5, "claims: invalid status", "B"),
        (6, "claims: missing claim_id", "null"),
    ]
    assert sorted(Path(seed_path).iterdir()) == seed_files


def test_streaming_trend_matches_batch_report_with_late_arriving_drugs(
    tables, run_roughly
):
    # One snapshot of the lookup tables for each of the four query starts.
    lookup_snapshots = [tables.replace(drugs=tables.drugs.limit(0))] * 3 + [tables]

    def start_query(stream, root):
        lookups = lookup_snapshots.pop(0)
        return claims.start_therapy_monthly_trend(stream, lambda: lookups, root)

    store = run_roughly(tables.claims, CLAIMS.ddl, start_query)
    streamed_df = store.read(claims.THERAPY_MONTHLY_TREND)
    assert to_multiset(streamed_df.collect()) == to_multiset(
        therapy_monthly_trend(tables).collect()
    )


def test_ledger_nets_corrections_transfers_and_deletions(spark, run_roughly):
    def make_row_image(payer, status, paid):
        return f'{{"payer_id": "{payer}", "claim_status": "{status}", "paid_amount_usd": {paid}}}'

    pending = make_row_image("A", "Pending", 0)
    paid = make_row_image("A", "Approved", 5)
    transferred = make_row_image("B", "x", 4.5)
    entries = make_dict_rows(
        "action changed_at old_values new_values",
        ("INSERT", "2025-01-01T01:00", None, pending),
        ("UPDATE", "2025-01-01T23:59", pending, paid),
        ("UPDATE", "2025-01-02", paid, transferred),
        ("DELETE", "2025-01-02", transferred, None),
        ("MERGE", "2025-01-03", paid, paid),
        ("INSERT", None, None, "not JSON"),
    )
    store = run_roughly(
        stored(spark, AUDIT_LOG, entries), AUDIT_LOG.ddl, claims.start_paid_ledger
    )
    assert to_multiset(shown(store.read(claims.PAID_LEDGER))) == to_multiset(
        [
            ("2025-01-01", "A", 3, 1, 1, "5.00"),
            ("2025-01-02", "A", 1, -1, -1, "-5.00"),
            ("2025-01-02", "B", 2, 0, 0, "0.00"),
            (None, None, 1, 1, 0, "0.00"),
        ]
    )


def test_each_late_delivery_raises_exactly_one_alert(tables, awkward_dir, run_roughly):
    alerts_df = run_roughly(
        tables.dispensing_events,
        DISPENSING_EVENTS.ddl,
        lambda stream, root: dispensing.start_late_deliveries(
            stream, lambda: tables, root
        ),
    ).read(dispensing.LATE_DELIVERIES)
    expected_sql = """
        SELECT dispense_id, claim_id, delivery_method, delivery_date,
            days_to_deliver - 7 AS days_late, patient_id, brand_name, is_cold_chain
        FROM dispensing_events LEFT JOIN claims USING (claim_id) LEFT JOIN drugs USING (drug_id)
        WHERE days_to_deliver > 7"""
    assert_matches_sql(alerts_df, awkward_dir, expected_sql)


def test_adherence_starts_at_third_fill_with_late_arriving_events(
    tables, awkward_dir, run_roughly
):
    adherence_df = run_roughly(
        tables.dispensing_events,
        DISPENSING_EVENTS.ddl,
        lambda stream, root: dispensing.start_patient_adherence(
            stream, lambda: tables, root
        ),
    ).read(dispensing.PATIENT_ADHERENCE)
    fill_dates = defaultdict(list)
    for patient, area, service_date, *_ in run_sql(awkward_dir, load_spec("fills"))[1]:
        fill_dates[patient, area] = sorted([*fill_dates[patient, area], service_date])
    assert sorted(adherence_df.collect()) == sorted(
        (
            *key,
            len(dates),
            dates[-1],
            dates[:3],
            len(dates) >= 3,
            dates[2] if len(dates) >= 3 else None,
        )
        for key, dates in fill_dates.items()
    )


def test_empty_stream_creates_empty_table_and_requires_dedicated_store(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    stream = read_feed(spark, str(tmp_path / "feed"), AUDIT_LOG.ddl)
    root = str(tmp_path / "store")
    claims.start_paid_ledger(stream, root).awaitTermination()
    assert TableStore(spark, root).read(claims.PAID_LEDGER).isEmpty()

    restored_store = TableStore(
        spark, str(tmp_path / "restored without its checkpoint")
    )
    restored_store.commit(TableStore(spark, root).snapshots, batch_id=0)
    with pytest.raises(ValueError, match="lost its checkpoint"):
        claims.start_paid_ledger(stream, restored_store.root)
    with pytest.raises(ValueError, match="another job"):
        claims.start_paid_ledger(
            stream, init_warehouse(spark, str(tmp_path / "warehouse")).root
        )


def test_streamed_records_are_validated_timestamped_and_audited_in_order(
    spark, warehouse, run_roughly
):
    records = make_dict_rows(
        "claim_id paid_amount_usd drug_id",
        *[("C1", "1", "D1"), ("C2", "3", "D1"), ("C2", "5", "D9")],
        *[("C1", "2", "D1"), ("C1", "-4", "D1"), ("C2", "6", "D1")],
    )
    # Records are split round-robin over three files, so this makes them arrive in row_no order.
    records = raw(spark, CLAIMS, records)
    renumbered_df = records.withColumn(
        "row_no", F.abs(records.paid_amount_usd.cast("long"))
    )
    run_roughly(
        renumbered_df,
        CLAIMS.raw_ddl,
        lambda stream, root: audited.start_audited_claims(stream, root, lambda: NOW),
    )
    reopened = Warehouse(spark, warehouse.root)
    earlier = str(EARLIER.at)
    now = str(NOW.at)
    audit_df = audited.read_streamed_audit_entries(reopened).orderBy(
        "record_id", "log_id"
    )
    columns = (
        "source_row_no action old_paid_usd new_paid_usd new_created_at old_updated_at"
    )
    assert shown(audit_df, *columns.split()) == [
        (1, "UPDATE", "80.00", "1.00", earlier, earlier),
        (2, "UPDATE", "1.00", "2.00", earlier, now),
        (3, "INSERT", None, "3.00", now, None),
        (6, "UPDATE", "3.00", "6.00", now, now),
    ]
    assert sorted(shown(reopened.read("quarantine_claims"), "row_no", "reasons")) == [
        ("4", ["paid_amount_usd: breaks_rule"]),
        ("5", ["drug_id: unknown_parent"]),
    ]
    assert reconcile(reopened.tables()).isEmpty()


def test_unmatched_event_is_counted_after_its_claim_loads(spark, warehouse, tmp_path):
    feed_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "out")

    def run_and_get_fills():
        start_job(
            spark, dispensing.PATIENT_ADHERENCE, feed_dir, warehouse.root, output_dir
        ).awaitTermination()
        return shown(
            read_table(spark, output_dir, dispensing.PATIENT_ADHERENCE), "total_fills"
        )

    stored(spark, DISPENSING_EVENTS, [{}, *[{"claim_id": "C2"}] * 2]).write.parquet(
        feed_dir
    )
    assert run_and_get_fills() == [(1,)]
    upsert_table(warehouse, CLAIMS, stored(spark, CLAIMS, [{"claim_id": "C2"}]), NOW)
    assert run_and_get_fills() == run_and_get_fills() == [(3,)]
    assert read_table(spark, output_dir, dispensing.WAITING_EVENTS).isEmpty()


def test_micro_batch_lookup_prunes_claim_partitions(spark, warehouse):
    claims_df = stored(spark, CLAIMS, [{"claim_id": f"C{i}"} for i in range(200)])
    with settings(spark, {PARTITION_BYTES_CONF: "500"}):
        upsert_table(warehouse, CLAIMS, claims_df, NOW)
    late_df = stored(spark, DISPENSING_EVENTS, [{"days_to_deliver": "9"}])
    alerts_df = dispensing.late_deliveries(late_df, warehouse.tables(), late_after=7)
    claim_files = set(warehouse.read("claims").inputFiles())
    assert len(claim_files) > 4 and len(claim_files & set(alerts_df.inputFiles())) == 1
    assert shown(alerts_df, "patient_id", "days_late") == [("P1", 2)]


def test_order_stages_advance_whether_claim_or_event_arrives_first(spark, tmp_path):
    def run_order_tracking(claim_ids, events):
        events = make_dict_rows("claim_id ship_date delivery_date", *events)
        for table, rows in (
            (CLAIMS, make_dict_rows("claim_id", *claim_ids)),
            (DISPENSING_EVENTS, events),
        ):
            stored(spark, table, rows).write.parquet(
                f"{tmp_path}/feed/{table.name}", "append"
            )
        job = orders.ORDER_TRACKING
        output_dir = f"{tmp_path}/out"
        start_job(
            spark, job, f"{tmp_path}/feed", "unused", output_dir
        ).awaitTermination()
        columns = "claim_id stage event_count open_events days_to_complete".split()
        return sorted(shown(read_table(spark, output_dir, job), *columns))

    assert run_order_tracking("A", [("B", None, "2024-01-15")]) == [
        ("A", "not_dispensed", 0, 0, None),
        ("B", "awaiting_claim", 1, 0, None),
    ]
    open_events = [
        ("A", "2024-01-11", None),
        ("C", "2024-01-11", None),
        ("C", None, None),
    ]
    assert run_order_tracking("BC", open_events) == [
        ("A", "in_transit", 1, 1, None),
        ("B", "delivered", 1, 0, 5),
        ("C", "preparing", 2, 2, None),
    ]


def test_streaming_aggregations_start_after_session_is_built_twice(
    spark, warehouse, tmp_path
):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    rebuilt_session = build_session(
        settings={"spark.checkpoint.dir": f"{checkpoint_dir}/again"}
    )
    for job, table in (
        (claims.PAID_LEDGER, AUDIT_LOG),
        (claims.THERAPY_MONTHLY_TREND, CLAIMS),
    ):
        feed_dir = f"{tmp_path}/{job}-feed"
        output_dir = f"{tmp_path}/{job}"
        warehouse.read(table.name).write.parquet(feed_dir)
        query = start_job(
            rebuilt_session,
            job,
            feed_dir,
            warehouse.root,
            output_dir,
            Pace(state_partitions=2),
        )
        query.awaitTermination()
        assert read_table(spark, output_dir, job).count() == 1
