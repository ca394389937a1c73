"""Tests for upserts, deletes, restatements and their audit trail."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from claimloom.audit import history
from claimloom.plans import queries, restate
from claimloom.plans.changes import Stamp, delete_claims, upsert_table
from claimloom.schema import CLAIMS, DISPENSING_EVENTS, DRUGS
from claimloom.sources.warehouse import Warehouse, init_warehouse
from claimloom.specs import load_spec
from tests.support import (
    LARGE_DATA_CONF,
    to_multiset,
    make_dict_rows,
    raw,
    run_sql,
    settings,
    shown,
    stored,
)

MONDAY, TUESDAY, WEDNESDAY = (
    Stamp(datetime(2025, 6, day), "tester") for day in (2, 3, 4)
)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create a warehouse with claims C1 and C2 loaded on Monday."""
    seeded_warehouse = init_warehouse(spark, str(tmp_path))
    upsert_table(
        seeded_warehouse,
        CLAIMS,
        stored(spark, CLAIMS, [{}, {"claim_id": "C2"}]),
        MONDAY,
    )
    return seeded_warehouse


@pytest.mark.parametrize(
    "size",
    [{}, LARGE_DATA_CONF, {"spark.sql.autoBroadcastJoinThreshold": "4k"}],
    ids=str,
)
def test_upsert_overwrites_with_nulls_and_preserves_created_at(spark, warehouse, size):
    batch = make_dict_rows(
        "claim_id diagnosis_code", ("C2", None), ("C3", "X3"), (None, "X4")
    )
    with settings(spark, size):
        upsert_table(warehouse, CLAIMS, stored(spark, CLAIMS, batch), TUESDAY)
    monday, tuesday = str(MONDAY.at), str(TUESDAY.at)
    claims = Warehouse(spark, warehouse.root).read("claims")
    assert claims.columns == CLAIMS.columns
    assert sorted(
        shown(claims, "claim_id", "diagnosis_code", "created_at", "updated_at")
    ) == [
        ("C1", "X1", monday, monday),
        ("C2", None, monday, tuesday),
        ("C3", "X3", tuesday, tuesday),
    ]
    assert warehouse.count("audit_log") == 4


def test_omitted_columns_default_on_insert_and_are_preserved_on_update(
    spark, warehouse
):
    upsert_table(
        warehouse, DRUGS, stored(spark, DRUGS, [{"formulary_tier": 1}]), MONDAY
    )
    batch = stored(spark, DRUGS, [{}, {"drug_id": "D2"}]).select(*DRUGS.file_columns)
    upsert_table(warehouse, DRUGS, batch, TUESDAY)
    drugs = shown(
        warehouse.read("drugs"), "drug_id", "formulary_tier", "requires_prior_auth"
    )
    assert sorted(drugs) == [("D1", 1, None), ("D2", 4, True)]


def test_claims_are_unchanged_when_audit_logging_fails(spark, warehouse, monkeypatch):
    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr("claimloom.plans.changes.audit_changes", fail)
    with pytest.raises(OSError, match="disk full"):
        upsert_table(
            warehouse, CLAIMS, stored(spark, CLAIMS, [{"claim_id": "C3"}]), TUESDAY
        )
    assert Warehouse(spark, warehouse.root).count("claims") == 2


def test_audit_log_captures_all_changes_and_supports_point_in_time_queries(
    spark, warehouse
):
    monday_snapshot = warehouse.read("claims").collect()
    upsert_table(warehouse, CLAIMS, warehouse.read("claims"), TUESDAY)
    upsert_table(
        warehouse, DISPENSING_EVENTS, stored(spark, DISPENSING_EVENTS, [{}]), TUESDAY
    )
    delete_requests = stored(
        spark, CLAIMS, make_dict_rows("claim_id", ("C1",), ("C2",), ("C2",), ("C9",))
    )
    outcomes = delete_claims(warehouse, delete_requests, WEDNESDAY)

    assert sorted(shown(outcomes)) == [
        ("C1", 1, "refused"),
        ("C2", 0, "deleted"),
        ("C9", 0, "not_found"),
    ]
    tables = warehouse.tables()
    assert shown(tables.claims, "claim_id") == [("C1",)]
    entries = tables.audit_log.filter("record_id = 'C2'").orderBy("log_id").collect()
    assert [
        (e.action, e.changed_by, bool(e.old_values), bool(e.new_values))
        for e in entries
    ] == [
        ("INSERT", "tester", False, True),
        ("UPDATE", "tester", True, True),
        ("DELETE", "tester", True, False),
    ]
    assert history.reconcile(tables).isEmpty()
    assert history.field_changes(tables.audit_log).isEmpty()
    assert to_multiset(
        history.claims_as_of(tables, MONDAY.at).collect()
    ) == to_multiset(monday_snapshot)


def test_each_loaded_claim_has_one_audit_entry_with_before_and_after_images(
    spark, awkward_dir
):
    def query_row_images(sql):
        columns, rows = run_sql(awkward_dir, sql)
        json_rows = (
            [v.isoformat() if hasattr(v, "isoformat") else v for v in row]
            for row in rows
        )
        return {row[0]: dict(zip(columns, row, strict=True)) for row in json_rows}

    def parse_image(image):
        return image and json.loads(image.replace('.000000"', '"'), parse_float=Decimal)

    before = query_row_images("FROM claims")
    after = query_row_images(load_spec("upsert_claims"))
    incoming_ids = {
        row[1] for row in run_sql(awkward_dir, load_spec("clean_claims"))[1]
    } - {None}
    entries = queries.audit_claim_load(spark, awkward_dir).collect()

    assert sorted(entry.record_id for entry in entries) == sorted(incoming_ids)
    log_ids = {entry.log_id for entry in entries}
    assert len(log_ids) == len(entries)
    assert min(log_ids) > max(query_row_images("FROM audit_log"))
    for entry in entries:
        old = before.get(entry.record_id)
        new = after[entry.record_id]
        assert entry.action == ("UPDATE" if old else "INSERT")
        assert (parse_image(entry.old_values), parse_image(entry.new_values)) == (
            old,
            new,
        )
        assert entry.old_status == (old and old["claim_status"])
        assert entry.new_paid_usd == new["paid_amount_usd"]


def test_restated_totals_match_full_recompute_after_intervening_changes(
    spark, warehouse
):
    def load_and_verify(stamp):
        date_updates = make_dict_rows(
            "claim_id service_date", ("C1", "2023-12-31"), ("C2", "N/A")
        )
        result = restate.load_and_restate_quarters(
            warehouse, raw(spark, CLAIMS, date_updates), stamp
        )
        recomputed_df = restate.quarterly_totals(warehouse.read("claims"))
        assert to_multiset(
            warehouse.read(restate.QUARTERLY_TOTALS).collect()
        ) == to_multiset(recomputed_df.collect())
        return sorted(shown(result))

    assert load_and_verify(TUESDAY) == [
        (2023, 4, 0, 1, "0.00", "80.00", "80.00"),
        (2024, 1, 2, 0, "160.00", "0.00", "-160.00"),
    ]
    upsert_table(
        warehouse, CLAIMS, stored(spark, CLAIMS, [{"claim_id": "C3"}]), TUESDAY
    )
    assert load_and_verify(WEDNESDAY) == [
        (2023, 4, 1, 1, "80.00", "80.00", "0.00"),
        (2024, 1, 1, 1, "80.00", "80.00", "0.00"),
    ]
