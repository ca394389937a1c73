"""Tests on small synthetic tables, with results calculated by hand from each job's definition."""

import json

import pytest

from claimloom.audit.history import status_history
from claimloom.catalog import QUERIES
from claimloom.cleaning import diagnostics
from claimloom.insights import adherence, backlog, billing, delivery, denials, spend
from claimloom.schema import AUDIT_LOG, DELIVERED_TABLES
from claimloom.sources.warehouse import read_table
from tests.awkward import write_folder
from tests.support import (
    to_multiset,
    make_tables,
    make_dict_rows,
    raw,
    records,
    shown,
    stored,
)

MONEY, TOTAL = "decimal(10,2)", "decimal(20,2)"


def assert_rows(df, expected_types, *expected_rows):
    assert [dtype for _, dtype in df.dtypes] == expected_types.split()
    assert to_multiset(shown(df)) == to_multiset(expected_rows)


def claims(columns, *rows):
    """Build claim records with sequential IDs C0, C1 and so on."""
    return [
        {"claim_id": f"C{n}"} | row
        for n, row in enumerate(make_dict_rows(columns, *rows))
    ]


def test_early_refill_carries_over_and_late_refill_leaves_coverage_gap(spark):
    # P1 is covered from 1 January to 29 February, and again from 11 March to 9 April.
    fills = [
        ("P1", "2024-01-01"),
        ("P1", "2024-01-21"),
        ("P1", "2024-03-11"),
        ("P2", "2024-04-05"),
    ]
    tables = make_tables(spark, claims=claims("patient_id service_date", *fills))
    assert_rows(
        adherence.days_covered(tables),
        f"string string bigint date int int {TOTAL} int",
        ("P1", "D1", 3, "2024-01-01", 96, 86, "89.58", 10),
        ("P2", "D1", 1, "2024-04-05", 1, 1, "100.00", 0),
    )
    (due_refill,) = shown(adherence.refills_due(tables))
    assert due_refill[0] == "P1" and "2024-04-10" in due_refill


def test_cohort_retention_counts_each_patient_once_per_month(spark):
    fills = [
        ("P1", "2024-01-05"),
        ("P2", "2024-01-31"),
        ("P1", "2024-03-01"),
        ("P1", "2024-03-09"),
    ]
    rows = claims("patient_id service_date", *fills)
    events = [{"claim_id": row["claim_id"]} for row in rows]
    tables = make_tables(spark, claims=rows, dispensing_events=events)
    assert_rows(
        adherence.refill_cohort_retention(tables),
        f"string date int bigint bigint {TOTAL}",
        ("Immunology", "2024-01-01", 0, 2, 2, "100.00"),
        ("Immunology", "2024-01-01", 2, 2, 1, "50.00"),
    )


def test_cold_chain_sla_counts_claim_amount_once_for_two_late_deliveries(spark):
    events = [{"days_to_deliver": days} for days in ("7", "8", "9")]
    events.append({"days_to_deliver": None, "delivery_date": None})
    tables = make_tables(
        spark, drugs=[{"is_cold_chain": True}], dispensing_events=events
    )
    assert_rows(
        delivery.cold_chain_delivery_sla(tables),
        f"date string bigint bigint bigint {TOTAL} int {TOTAL}",
        ("2024-01-01", "Mail", 4, 1, 2, "50.00", 9, "80.00"),
    )


def test_pending_claim_aging_buckets_and_lag_triangle_completion(spark):
    rows = claims(
        "claim_status service_date created_at billed_amount_usd paid_amount_usd",
        ("Pending", "2024-01-01", "2024-01-31", "300", "10"),
        ("Pending", "2024-01-02", "2024-03-01", "100", "30"),
        ("Approved", "2024-02-01", None, "1", "1"),
    )
    assert_rows(
        backlog.pending_claim_aging(make_tables(spark, claims=rows)),
        f"string int bigint {TOTAL} int {TOTAL}",
        ("Y1", 0, 1, "100.00", 30, "25.00"),
        ("Y1", 31, 1, "300.00", 31, "75.00"),
    )
    assert_rows(
        backlog.claim_lag_triangle(make_tables(spark, claims=rows)),
        f"date int bigint {TOTAL} {TOTAL} {TOTAL}",
        ("2024-01-01", 0, 1, "10.00", "10.00", "25.00"),
        ("2024-01-01", 2, 1, "30.00", "40.00", "100.00"),
    )


def test_quarterly_yoy_spend_and_linear_forecast(spark):
    def make_spend_tables(*rows):
        return make_tables(spark, claims=claims("service_date paid_amount_usd", *rows))

    tables = make_spend_tables(
        ("2023-02-01", "80"), ("2024-03-31", "100"), ("2024-04-01", "5")
    )
    assert_rows(
        spend.yoy_therapy_spend(tables).drop("therapy_area"),
        "int int" + f" {TOTAL}" * 5,
        (2023, 1, "80.00", None, None, None, "80.00"),
        (2024, 1, "100.00", "80.00", "20.00", "25.00", "100.00"),
        (2024, 2, "5.00", None, None, None, "105.00"),
    )
    # Monthly totals are 10, 0 and 50, so the mean is 20 and the slope is 20.
    assert_rows(
        spend.therapy_spend_forecast(
            make_spend_tables(("2024-01-09", "10"), ("2024-03-09", "50")), 2
        ),
        "string date double double int",
        ("Immunology", "2024-04-01", 60.0, 20.0, 3),
        ("Immunology", "2024-05-01", 80.0, 20.0, 3),
    )


def test_high_cost_patients_rounds_cutoff_up_and_breaks_ties_by_lowest_id(spark):
    rows = [("P999", "100"), *((f"P{n:03d}", "1") for n in range(100))]
    assert_rows(
        spend.high_cost_patients(
            make_tables(spark, claims=claims("patient_id paid_amount_usd", *rows))
        ),
        f"int string bigint bigint {TOTAL} {TOTAL}",
        (2024, "P999", 1, 1, "100.00", "50.00"),
        (2024, "P000", 2, 1, "1.00", "50.50"),
    )


def test_member_months_count_from_enrollment_with_or_without_claims(spark):
    patients = make_dict_rows(
        "patient_id enrollment_date", ("P1", "2020-01-01"), ("P2", "2024-02-29")
    )
    rows = claims(
        "patient_id service_date paid_amount_usd",
        *[
            ("P2", "2024-01-10", "9"),
            ("P2", "2024-03-01", "0.02"),
            ("P2", "2024-03-02", "0.03"),
        ],
    )
    assert_rows(
        spend.member_month_spend(make_tables(spark, claims=rows, patients=patients)),
        f"date string bigint bigint bigint {TOTAL} {TOTAL}",
        ("2024-01-01", "Commercial", 1, 0, 0, "0.00", "0.00"),
        ("2024-02-01", "Commercial", 2, 0, 0, "0.00", "0.00"),
        ("2024-03-01", "Commercial", 2, 1, 2, "0.05", "0.03"),
    )


def test_spend_change_decomposes_into_volume_price_and_mix(spark):
    # Volume: days supply triples (+200). Price: D1 costs 20 more than its doubled volume explains.
    # Mix: D2 is new and costs 400 more.
    rows = claims(
        "drug_id service_date days_supply paid_amount_usd",
        ("D1", "2023-05-01", "30", "100"),
        ("D1", "2024-05-01", "60", "220"),
        ("D2", "2024-05-01", None, "500"),
    )
    assert_rows(
        spend.spend_change_drivers(
            make_tables(spark, claims=rows, drugs=[{}, {"drug_id": "D2"}])
        ),
        "string int" + f" {TOTAL}" * 5,
        ("Immunology", 2024, "720.00", "100.00", "200.00", "20.00", "400.00"),
    )


def test_thirty_day_resubmission_window_and_denial_rates_by_payer(spark):
    rows = claims(
        "claim_status service_date payer_id denial_reason",
        ("Denied", "2024-01-01", "Y1", "b"),
        ("Denied", "2023-12-31", "Y1", "a"),
        ("Approved", "2024-01-31", "Y1", None),
        ("Approved", "2024-01-31", "Y2", None),
    )
    assert_rows(
        denials.denial_resubmissions(make_tables(spark, claims=rows)),
        f"string string string string string int {MONEY}",
        ("C0", "P1", "D1", "b", "C2", 30, "80.00"),
        ("C1", "P1", "D1", "a", None, None, None),
    )
    assert_rows(
        denials.drug_payer_denial_rates(make_tables(spark, claims=rows), min_claims=3),
        f"string string bigint bigint {TOTAL} {TOTAL} string",
        ("D1", "Y1", 3, 2, "66.67", "0.00", "a"),
    )


def test_detects_duplicate_billing_and_claim_dispense_mismatches(spark):
    rows = claims(
        "claim_status created_at",
        ("Approved", None),
        ("Approved", "2024-02-01"),
        ("Pending", None),
    )
    events = [{"claim_id": claim_id} for claim_id in ("C1", "C2", "C9", "C9")]
    tables = make_tables(spark, claims=rows, dispensing_events=events)
    assert_rows(
        billing.duplicate_billing(tables),
        f"string string string date {MONEY} string bigint",
        ("C0", "P1", "D1", "2024-01-10", "80.00", "C1", 2),
    )
    assert_rows(
        billing.claim_dispense_mismatches(tables),
        f"string string string {MONEY} bigint date",
        ("C0", "approved_not_dispensed", "Approved", "100.00", 0, None),
        ("C2", "dispensed_not_approved", "Pending", "100.00", 1, "2024-01-10"),
        ("C9", "unknown_claim", None, None, 2, "2024-01-10"),
    )


def test_status_history_merges_consecutive_entries_with_same_status(spark):
    changes = [
        ("INSERT", "Pending"),
        ("UPDATE", "Pending"),
        ("UPDATE", "Denied"),
        ("DELETE", None),
    ]
    timestamps = [f"2025-01-0{day} 00:00:00" for day in range(1, 5)]
    entries = make_dict_rows(
        "log_id action changed_at new_values",
        *(
            (n, a, timestamps[n], json.dumps({"claim_status": s}))
            for n, (a, s) in enumerate(changes)
        ),
    )
    assert_rows(
        status_history(stored(spark, AUDIT_LOG, entries)),
        "string int string timestamp_ntz timestamp_ntz string bigint",
        ("C1", 1, "Pending", timestamps[0], timestamps[2], "Denied", 2),
        ("C1", 2, "Denied", timestamps[2], timestamps[3], "Deleted", 1),
        ("C1", 3, "Deleted", timestamps[3], None, None, 1),
    )


def test_dates_are_parsed_strictly_in_sender_format(spark):
    raw_dates = [
        " 01/10/2024",
        "1/10/2024",
        "13/01/2024",
        "2024-01-10",
        "01/01/0000",
        "N/A",
    ]
    raw_tables = make_tables(
        spark, raw, claims=[{"service_date": text} for text in raw_dates]
    )
    dates_df = diagnostics.read_sender_dates(raw_tables, {"claims": "MM/DD/YYYY"})
    service_dates_df = dates_df.filter("table_name = 'raw_claims'").sort("row_no")
    assert shown(service_dates_df, "date_value", "outcome") == [
        ("2024-01-10", "read"),
        *[(None, "unreadable")] * 4,
        (None, "missing"),
    ]
    with pytest.raises(ValueError, match="once each"):
        diagnostics.read_sender_dates(raw_tables, {"claims": "MM/YY"})


@pytest.fixture(scope="module")
def delivery_dir(tmp_path_factory):
    """Write raw files that each hold one valid record followed by the dirty records below."""
    dirty_records = {
        "drugs": [{"drug_id": "D2", "brand_name": "Kelvorra", "manufacturer": "NA"}],
        "prescribers": [{"prescriber_id": "R2", "npi": " 1"}],
        "patients": [
            {"patient_id": "P2", "gender": " F", "state": "Ohio"},
            {"patient_id": "P3", "gender": "f", "enrollment_date": "soon"},
        ],
        "claims": [
            {
                "claim_id": "C2",
                "days_supply": "60.7",
                "paid_amount_usd": "1.005",
                "drug_id": "D9",
            },
            {
                "claim_id": "C3",
                "days_supply": "45",
                "claim_status": "Denied ",
                "service_date": "?",
            },
        ],
        "dispensing_events": [{"ship_date": " 2024-01-11"}],
    }
    rows_by_table = {
        table.raw_name: [
            {"row_no": row_no} | record
            for row_no, record in enumerate(
                records(table, [{}, *dirty_records.get(table.name, [])]), 1
            )
        ]
        for table in DELIVERED_TABLES
    }
    return write_folder(tmp_path_factory.mktemp("delivery"), rows_by_table)


EXPECTED_FINDINGS = {
    "check_not_null": [("raw_drugs", 2, "D2", "manufacturer")],
    "check_rules": [
        ("raw_patients", 2, "P2", "gender"),
        ("raw_patients", 3, "P3", "gender"),
        ("raw_claims", 3, "C3", "claim_status"),
        ("raw_claims", 3, "C3", "days_supply"),
    ],
    "check_unique": [
        ("raw_dispensing", "dispense_id", "E1", 2),
        ("raw_prescribers", "npi", "0000000001", 2),
    ],
    "check_foreign_keys": [("raw_claims", 2, "C2", "drug_id", "D9")],
    "check_type_bounds": [
        ("raw_patients", 2, "P2", "state", "too_long"),
        ("raw_patients", 3, "P3", "enrollment_date", "unreadable"),
        ("raw_claims", 3, "C3", "service_date", "unreadable"),
    ],
    "unreadable_dates": [
        ("raw_patients", 3, "P3", "enrollment_date", "soon"),
        ("raw_claims", 3, "C3", "service_date", "?"),
    ],
    "normalize_nulls": [(1, "C1"), (2, "C2"), (3, "C3")],
    "dedup_first": [(1, "E1")],
    "reject_rows": [(1, "P1", "F"), (2, "P2", " F")],
    "derive_attributes": [
        (1, "D1", "Alpha", 4, True, False),
        (2, "D2", "Kelvorra", 4, True, True),
    ],
    "normalize_text": [(2, "gender", " F", "F"), (2, "state", "Ohio", "OHIO")],
    "pad_identifier": [(2, "npi", " 1", "0000000001")],
    "coerce_numeric": [(2, "paid_amount_usd", "1.005", "1.01")],
    "parse_dates": [(2, "ship_date", " 2024-01-11", "2024-01-11")],
    "default_invalid": [(3, "days_supply", "45", "30")],
    "impute_when": [(3, "denial_reason", None, "Unspecified")],
}


@pytest.mark.parametrize(
    ("name", "expected"), EXPECTED_FINDINGS.items(), ids=EXPECTED_FINDINGS
)
def test_each_check_and_cleaning_step_reports_expected_findings(
    spark, delivery_dir, name, expected
):
    rows = shown(QUERIES[name](spark, delivery_dir))
    assert to_multiset(row[: len(expected[0])] for row in rows) == to_multiset(expected)


@pytest.mark.parametrize(
    ("name", "report", "expected"),
    [
        ("clean_claims", "unreadable_service_dates", ("C3", "?")),
        ("clean_patients", "unreadable_enrollment_dates", ("P3", "soon")),
    ],
)
def test_cleaning_reports_unparseable_dates_that_would_fail_load(
    spark, delivery_dir, tmp_path, name, report, expected
):
    QUERIES[name](spark, delivery_dir, str(tmp_path))
    assert shown(
        read_table(spark, str(tmp_path), report), "record_id", "raw_value"
    ) == [expected]


def test_single_matching_claim_appears_in_all_sixteen_grouping_sets(
    spark, delivery_dir
):
    totals_df = QUERIES["dashboard_filter_totals"](spark, delivery_dir)
    assert sorted(
        shown(totals_df, "rolled_up", "year", "total", "unique_patients", "total_paid")
    ) == [
        (grouping_id, None if grouping_id >= 8 else 2024, 1, 1, "80.00")
        for grouping_id in range(16)
    ]


def test_adopted_warehouse_check_reports_every_violation_type(spark, sample_dir):
    problems_df = (
        QUERIES["check_adopted_warehouse"](spark, sample_dir)
        .select("problem")
        .distinct()
    )
    expected = {"missing", "too_long", "breaks_rule", "not_unique", "unknown_parent"}
    assert {row.problem for row in problems_df.collect()} == expected
