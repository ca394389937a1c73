"""Load metrics are collected without extra scans. The invalid records are synthetic."""

from dataclasses import astuple

from claimloom.plans.load import LoadPolicy, LoadResult, load_table
from claimloom.schema import CLAIMS, PATIENTS
from claimloom.sources.warehouse import init_warehouse
from tests.support import make_tables, make_dict_rows, raw, settings, stored
from tests.volume.support import (
    NOW,
    LOW_BROADCAST_THRESHOLD_CONF,
    claims,
    make_scan_counter,
)


def test_load_counts_claims_without_extra_scans(spark, tmp_path, monkeypatch):
    warehouse = init_warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.save(
        "claims", stored(spark, CLAIMS, [*claims([0, 0, 1]), {"claim_id": None}])
    )
    records = [
        *claims([*range(50), 7]),
        *claims([50, 51], claim_status=None),
        {"claim_id": None},
    ]
    raw_df = raw(spark, CLAIMS, records)
    quarantine_policy = LoadPolicy(quarantine=True)
    count_scans = make_scan_counter(spark, monkeypatch)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        result = load_table(
            warehouse, CLAIMS, raw_df, NOW, quarantine_policy, make_tables(spark)
        )

    # One scan each for the key filter, the join, the table, the audit log and the quarantine.
    assert count_scans("/staged-") == 5
    (rewritten_path,) = warehouse.snapshots["claims"].paths
    assert count_scans(rewritten_path.rpartition("/")[2]) == 0
    assert astuple(result)[:10] == ("claims", "loaded", 54, 1, 2, 51, 1, 48, 2, 52)
    assert result.issues == {"claims: invalid status": 2}
    assert warehouse.count("claims") == 52


def test_issues_are_counted_per_cleaning_rule_and_empty_file_has_none(spark, tmp_path):
    warehouse = init_warehouse(spark, str(tmp_path / "warehouse"))
    empty_result = load_table(warehouse, PATIENTS, raw(spark, PATIENTS, []), NOW)
    assert empty_result == LoadResult("patients", "loaded")

    rows = [
        ("P1", "?", "?"),
        ("P2", None, "Medicare"),
        ("P3", "F", None),
        ("P3", "F", "Medicare"),
    ]
    raw_df = raw(
        spark, PATIENTS, make_dict_rows("patient_id gender insurance_type", *rows)
    )
    result = load_table(warehouse, PATIENTS, raw_df, NOW)
    assert astuple(result)[:10] == ("patients", "loaded", 4, 1, 3, 0, 0, 0, 0, 0)
    assert result.issues == {
        "patients: invalid gender": 2,
        "patients: invalid insurance type": 1,
    }
