"""Tests for upserting large batches that consist mostly of new keys."""

from claimloom.plans import changes
from claimloom.schema import CLAIMS
from claimloom.sources.warehouse import init_warehouse
from tests.support import to_multiset, settings, shown, stored
from tests.volume.support import (
    EARLIER,
    NOW,
    LOW_BROADCAST_THRESHOLD_CONF,
    claims,
    spy,
    make_populated_warehouse,
)


def test_new_rows_bypass_join_with_existing_rows(spark, tmp_path, monkeypatch):
    warehouse = make_populated_warehouse(spark, tmp_path, 200)
    upsert_calls = spy(monkeypatch, changes, "upsert")
    batch_df = stored(spark, CLAIMS, claims(range(100, 1000), diagnosis_code=None))
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        changes.upsert_table(warehouse, CLAIMS, batch_df, NOW)
    claim_rows = shown(
        warehouse.read("claims"), "claim_id", "diagnosis_code", "created_at"
    )
    assert to_multiset(claim_rows) == to_multiset(
        (f"C{n}", "X1" if n < 100 else None, str(EARLIER if n < 200 else NOW.at))
        for n in range(1000)
    )
    assert to_multiset(shown(warehouse.read("audit_log"), "action")) == {
        ("UPDATE",): 100,
        ("INSERT",): 800,
    }
    assert (
        100
        <= sum(args[1].count() for args, _ in upsert_calls if not args[0].isEmpty())
        < 200
    )


def test_new_rows_are_inserted_and_audited_without_materialization(
    spark, tmp_path, monkeypatch
):
    warehouse = init_warehouse(spark, str(tmp_path / "warehouse"))
    materialize_calls = spy(monkeypatch, changes, "materialize")
    batch_df = stored(spark, CLAIMS, [*claims(range(300)), {"claim_id": None}])
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        changes.upsert_table(warehouse, CLAIMS, batch_df, NOW)
        changes.upsert_table(warehouse, CLAIMS, batch_df.limit(0), NOW)
    assert not sum(
        df.count() for (df, purpose, _), _ in materialize_calls if purpose == "merged"
    )
    claim_rows = shown(warehouse.read("claims"), "claim_id", "created_at", "updated_at")
    assert to_multiset(claim_rows) == to_multiset(
        (f"C{n}", str(NOW.at), str(NOW.at)) for n in range(300)
    )
    audit_rows = shown(warehouse.read("audit_log"), "record_id", "action", "old_values")
    assert to_multiset(audit_rows) == to_multiset(
        (f"C{n}", "INSERT", None) for n in range(300)
    )


def test_upsert_preserves_existing_rows_with_duplicate_or_null_ids(spark, tmp_path):
    warehouse = init_warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.save(
        "claims", stored(spark, CLAIMS, [*claims([0, 0]), {"claim_id": None}])
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        changes.upsert_table(
            warehouse, CLAIMS, stored(spark, CLAIMS, claims(range(50))), NOW
        )
    expected_ids = [None, "C0", *(f"C{n}" for n in range(50))]
    assert to_multiset(shown(warehouse.read("claims"), "claim_id")) == to_multiset(
        zip(expected_ids)
    )
    audit_df = warehouse.read("audit_log")
    assert to_multiset(shown(audit_df, "action")) == {("UPDATE",): 2, ("INSERT",): 49}
    assert len(set(shown(audit_df, "log_id"))) == 51
