"""Tests for restating quarterly totals after a large load."""

from claimloom.plans import restate
from claimloom.schema import CLAIMS
from tests.support import raw, settings, shown
from tests.volume.support import (
    NOW,
    LOW_BROADCAST_THRESHOLD_CONF,
    claims,
    spy,
    make_populated_warehouse,
)


def test_totals_are_adjusted_without_rejoining_claims(spark, tmp_path, monkeypatch):
    warehouse = make_populated_warehouse(spark, tmp_path, 300)
    claim_files = set(warehouse.read("claims").inputFiles())
    backdated_df = raw(
        spark, CLAIMS, claims(range(200, 350), service_date="2023-12-31")
    )
    by_quarter_calls = spy(monkeypatch, restate, "_by_quarter")
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        result_df = restate.load_and_restate_quarters(warehouse, backdated_df, NOW)
    assert sorted(shown(result_df)) == [
        (2023, 4, 0, 150, "0.00", "12000.00", "12000.00"),
        (2024, 1, 300, 200, "24000.00", "16000.00", "-8000.00"),
    ]
    (deltas_df,), _ = by_quarter_calls[-1]
    assert not claim_files & set(deltas_df.inputFiles())
