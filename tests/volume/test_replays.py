"""Tests for large streaming batches with per-record audit entries."""

import pytest

from claimloom.plans import changes
from claimloom.schema import CLAIMS, DRUGS, PATIENTS, PAYERS, PRESCRIBERS
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming import audited
from claimloom.streaming.jobs import start_job
from tests.support import make_dict_rows, raw, settings, shown, stored
from tests.volume.support import (
    EARLIER,
    NOW,
    LOW_BROADCAST_THRESHOLD_CONF,
    claims,
    spy,
    make_populated_warehouse,
)


@pytest.mark.parametrize(
    "size", [{}, LOW_BROADCAST_THRESHOLD_CONF], ids=["small", "large"]
)
def test_single_merge_produces_audit_history_and_updates_table(
    spark, tmp_path, monkeypatch, size
):
    warehouse = make_populated_warehouse(spark, tmp_path, 600)
    feed_path = str(tmp_path / "feed")
    for table in (PAYERS, DRUGS, PRESCRIBERS, PATIENTS):
        warehouse.save(table.name, stored(spark, table, [{}]))
    payments = [
        ("C1", "1"),
        ("N1", "2"),
        ("C1", "3"),
        ("N1", "4"),
        ("N2", "5"),
        ("C1", "-6"),
    ]
    records = make_dict_rows("claim_id paid_amount_usd", *payments) + claims(
        range(300, 550)
    )
    raw(spark, CLAIMS, records).write.parquet(feed_path)
    upsert_calls = spy(monkeypatch, changes, "upsert")
    with settings(spark, size):
        job = audited.AUDITED_CLAIMS
        start_job(
            spark, job, feed_path, warehouse.root, None, stamp=lambda: NOW
        ).awaitTermination()

    warehouse = Warehouse(spark, warehouse.root)
    earlier = str(EARLIER)
    now = str(NOW.at)
    audit_df = audited.read_streamed_audit_entries(warehouse).orderBy("log_id")
    columns = "source_row_no action old_paid_usd new_created_at old_updated_at".split()
    audit_rows = shown(audit_df, *columns)
    assert [entry for entry in audit_rows if entry[0] <= 7] == [
        (1, "UPDATE", "80.00", earlier, earlier),
        (3, "UPDATE", "1.00", earlier, now),
        (7, "UPDATE", "80.00", earlier, earlier),
        (2, "INSERT", None, now, None),
        (4, "UPDATE", "2.00", now, now),
        (5, "INSERT", None, now, None),
    ]
    assert len(audit_rows) == 255
    expected = {
        f"C{n}": ("80.00", now if 300 <= n < 550 else earlier) for n in range(600)
    }
    expected |= {"C1": ("3.00", now), "N1": ("4.00", now), "N2": ("5.00", now)}
    table = shown(warehouse.read("claims"), "claim_id", "paid_amount_usd", "updated_at")
    assert sorted(table) == sorted((key, *values) for key, values in expected.items())
    assert not upsert_calls
