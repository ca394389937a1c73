"""End-to-end tests for CSV loads and publishing. The invalid records are synthetic."""

from datetime import datetime
from hashlib import sha256

import pytest

from claimloom.dashboard.selection import Selection
from claimloom.plans import feeds, publish
from claimloom.plans.changes import Stamp
from claimloom.plans.load import LoadPolicy, load_table
from claimloom.schema import CLAIMS, DRUGS, PATIENTS, PRESCRIBERS
from claimloom.sources.folders import adopt_tables
from claimloom.sources.warehouse import init_warehouse, read_table
from claimloom.validation.stored import check_warehouse
from tests.support import write_delivery, make_dict_rows, raw, shown, stored
from tests.test_reports import EXAMPLE_TABLES

FIRST = Stamp(datetime(2025, 7, 1))
SECOND = Stamp(datetime(2025, 7, 2))
QUARANTINE_POLICY = LoadPolicy(quarantine=True)


@pytest.fixture
def warehouse(spark, tmp_path):
    return init_warehouse(spark, str(tmp_path / "warehouse"))


def test_invalid_date_fails_strict_load_even_in_rejected_record(spark, warehouse):
    bad_date = {"enrollment_date": "2023-02-30"}
    with_rejected_df = raw(
        spark, PATIENTS, [{}, {"patient_id": "P2", "gender": "?"} | bad_date]
    )
    with_duplicate_df = raw(spark, PATIENTS, [{}, bad_date])

    result = load_table(warehouse, PATIENTS, with_rejected_df, FIRST)
    assert (result.status, result.rows_faulty, result.unreadable_dates) == (
        "failed",
        0,
        1,
    )
    assert warehouse.count("patients") == 0
    assert load_table(warehouse, PATIENTS, with_duplicate_df, FIRST).status == "loaded"


def test_load_allows_npi_swaps_but_rejects_npi_still_in_use(spark, warehouse):
    def load_prescribers(*rows):
        prescribers = raw(
            spark, PRESCRIBERS, make_dict_rows("prescriber_id npi", *rows)
        )
        return load_table(warehouse, PRESCRIBERS, prescribers, FIRST).status

    assert load_prescribers(("A", "1"), ("B", "2")) == "loaded"
    assert load_prescribers(("A", "2"), ("B", "1")) == "loaded"
    assert load_prescribers(("C", "0000000001")) == "failed"


def test_quarantined_prescriber_retains_existing_npi(spark, warehouse):
    def load_prescribers(*rows):
        prescribers = raw(
            spark, PRESCRIBERS, make_dict_rows("prescriber_id npi state", *rows)
        )
        return load_table(
            warehouse, PRESCRIBERS, prescribers, FIRST, QUARANTINE_POLICY
        ).rows_faulty

    load_prescribers(*((key, str(npi), "OH") for npi, key in enumerate("ABCDEFG", 1)))
    chained_updates = [
        ("A", "9", "Ohio"),
        *((key, str(npi), "OH") for npi, key in enumerate("BCDE", 1)),
    ]
    assert load_prescribers(*chained_updates, ("F", "7", "OH"), ("G", "6", "OH")) == 5
    stored_npis = sorted(shown(warehouse.read("prescribers"), "prescriber_id", "npi"))
    assert [int(npi) for _, npi in stored_npis] == [1, 2, 3, 4, 5, 7, 6]


def test_feeds_tokenize_ids_and_suppress_small_group_demographics(
    spark, warehouse, tmp_path
):
    drugs = make_dict_rows("drug_id manufacturer", ("D1", "One"), ("D2", "Two"))
    patients = make_dict_rows(
        "patient_id age", ("P1", "91"), ("P2", "104"), ("P3", "89")
    )
    fills = [
        ("P1", "D1"),
        ("P2", "D1"),
        ("P3", "D1"),
        ("P3", "D1"),
        ("P1", "D2"),
        ("P1", "D9"),
    ]
    claims = make_dict_rows(
        "claim_id patient_id drug_id", *((f"C{n}", *f) for n, f in enumerate(fills))
    )
    for table, rows in ((DRUGS, drugs), (PATIENTS, patients), (CLAIMS, claims)):
        warehouse.save(table.name, stored(spark, table, rows))
    output_dir = tmp_path / "feeds"
    # Dummy secrets, for testing only.
    for secret in ("earlier", "s"):
        feeds_df = feeds.export_manufacturer_feeds(
            spark, warehouse.root, secret, str(output_dir), 2
        )

    profiles = {
        row.claim_token: (row.state, row.age_band) for row in feeds_df.collect()
    }
    disclosed, suppressed = ("OH", 90), (None, None)
    expected = {
        "One|C0": disclosed,
        "One|C1": disclosed,
        "One|C2": suppressed,
        "One|C3": suppressed,
    }
    expected["Two|C4"] = suppressed
    assert profiles == {
        sha256(f"s|{key}".encode()).hexdigest(): v for key, v in expected.items()
    }
    assert (
        spark.read.parquet(
            f"{output_dir}/current/{feeds.FEEDS_DATASET}/feed=Two"
        ).count()
        == 1
    )


def test_publish_preserves_row_order_and_rerun_overwrites_reports(
    spark, warehouse, sample_dir, tmp_path
):
    sample_warehouse = adopt_tables(spark, sample_dir)
    output_dir = str(tmp_path / "reports")
    publish.publish_reports(spark, sample_warehouse.root, output_dir)
    for name, (report, _) in publish.REPORTS.items():
        actual_df = read_table(spark, output_dir, name)
        expected_df = report(sample_warehouse.tables())
        assert (actual_df.dtypes, actual_df.collect()) == (
            expected_df.dtypes,
            expected_df.collect(),
        )

    summary = publish.publish_reports(spark, warehouse.root, output_dir)
    fixed_row_counts = {"executive_summary": 1, "warehouse_quality": 5}
    assert sorted(shown(summary)) == sorted(
        (n, fixed_row_counts.get(n, 0), 0) for n in publish.REPORTS
    )
    assert spark.read.parquet(f"{output_dir}/current/top_drugs").isEmpty()


def test_dashboard_refresh_applies_selection_only_to_filterable_datasets(
    spark, tmp_path
):
    input_dir = write_delivery(tmp_path / "files", **EXAMPLE_TABLES)
    output_dir = str(tmp_path / "dashboard")
    summary = publish.refresh_dashboard(
        spark, input_dir, Selection(statuses=["Approved"]), output_dir
    )
    dataset_stats = {
        name: (filtered, row_count) for name, filtered, row_count in summary.collect()
    }

    assert (
        len(dataset_stats),
        sum(filtered for filtered, _ in dataset_stats.values()),
    ) == (19, 13)
    assert dataset_stats["filter_claims"] == (True, 3)
    assert dataset_stats["denial_reason_mix"] == (True, 0)
    assert shown(read_table(spark, output_dir, "top_brands_by_paid")) == [
        ("Alpha", "Immunology", "230.01"),
        ("Beta", "Oncology", "0.00"),
    ]
    assert shown(read_table(spark, output_dir, "quality_score")) == [
        (3, 2, 5, 40.0, False)
    ]
