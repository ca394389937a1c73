"""Tests for record-level cleaning and validation, using synthetic dirty values."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from claimloom.cleaning import cleaners, diagnostics
from claimloom.operators.cleaning import parse_dates
from claimloom.schema import CLAIMS, DRUGS, PAYERS, PRESCRIBERS, ROW_NO
from claimloom.sources.folders import read_raw_tables
from claimloom.validation.stored import check_warehouse
from tests.support import to_multiset, make_tables, make_dict_rows, raw, shown


def test_columns_match_by_normalized_name_in_any_order(spark):
    payers = raw(spark, PAYERS, [{"payer_type": None}])
    messy_df = payers.select(
        *(F.col(c).alias(f" {c.title()} ") for c in reversed(payers.columns))
    )
    cleaned = cleaners.clean_payers(messy_df.withColumn("extra", F.lit(1)))
    assert shown(cleaned) == [(1, "Y1", "North", "Commercial")]


def test_valid_duplicate_is_dropped_when_first_record_is_rejected(spark):
    claims = raw(
        spark, CLAIMS, [{"claim_status": "approved"}, {}, {"claim_status": "approved"}]
    )
    assert cleaners.clean_claims(claims).isEmpty()
    assert sorted(shown(diagnostics.dropped_claim_rows(claims).drop("raw"))) == [
        (1, "C1", 1, "invalid_status", 0, True),
        (2, "C1", 1, "conflicting_repeat", 1, True),
        (3, "C1", 1, "exact_repeat", 0, True),
    ]


def test_issue_report_uses_first_failed_rule_and_counts_missing_ids_once(spark):
    delivery = make_tables(
        spark,
        raw,
        payers=make_dict_rows("payer_id", (None,), ("",), ("N/A",)),
        patients=[{"gender": None, "insurance_type": "Self-pay"}],
    )
    assert dict(shown(diagnostics.issue_report(delivery))) == {
        "payers: missing payer_id": 1,
        "patients: invalid gender": 1,
    }


def test_claim_values_are_defaulted_but_not_corrected(spark):
    columns = "claim_id claim_status denial_reason days_supply billed_amount_usd quantity_dispensed"
    claims = make_dict_rows(
        columns,
        ("A", "\tDenied ", "N/A", "60.7", "-1", "0"),
        ("B", "Denied", " ", "45", "x", "x"),
        ("C", "Pending", None, "1e9", "1e9", "1e9"),
    )
    assert sorted(
        shown(cleaners.clean_claims(raw(spark, CLAIMS, claims)), *columns.split())
    ) == [
        ("A", "Denied", "Unspecified", 60, "-1.00", 0),
        ("B", "Denied", " ", 30, "0.00", 1),
        ("C", "Pending", None, 30, None, None),
    ]


def test_drugs_require_positive_cost_and_cold_chain_requires_exact_brand_match(spark):
    drugs = make_dict_rows(
        "drug_id brand_name avg_monthly_cost_usd",
        ("A", "Humira", "0.005"),
        ("B", "Humira ", "1e12"),
        ("C", None, "1"),
        ("D", "x", "0.004"),
        ("E", "x", "-1e12"),
        ("F", "x", "on request"),
    )
    cleaned = cleaners.clean_drugs(raw(spark, DRUGS, drugs))
    assert sorted(
        shown(cleaned, "drug_id", "avg_monthly_cost_usd", "is_cold_chain")
    ) == [
        ("A", "0.01", True),
        ("B", None, False),
        ("C", "1.00", False),
    ]


def test_npis_are_zero_padded_but_not_truncated(spark):
    prescribers = make_dict_rows(
        "prescriber_id npi state",
        ("A", " 123", "\tnc"),
        ("B", "12345678901", "NA"),
        ("C", "", " "),
    )
    cleaned = cleaners.clean_prescribers(raw(spark, PRESCRIBERS, prescribers)).orderBy(
        ROW_NO
    )
    assert shown(cleaned, "npi", "state") == [
        ("0000000123", "NC"),
        ("12345678901", None),
        (None, ""),
    ]


def test_strict_date_parsing_rejects_invalid_dates_but_allows_missing_values(spark):
    def parse(text):
        claims = raw(spark, CLAIMS, [{"service_date": text}])
        return parse_dates(claims, ["service_date"], strict=True).first().service_date

    assert parse("N/A") is None
    with pytest.raises(
        SparkRuntimeException, match="unreadable service_date: 2023-02-30"
    ):
        parse("2023-02-30")


def test_every_record_is_either_retained_or_reported_as_dropped(spark, awkward_dir):
    claims = read_raw_tables(spark, awkward_dir).claims
    valid_df = cleaners.clean_claims(claims)
    dropped_df = diagnostics.dropped_claim_rows(claims)
    assert to_multiset(
        shown(valid_df, ROW_NO) + shown(dropped_df, ROW_NO)
    ) == to_multiset(shown(claims, ROW_NO))


def test_clean_claims_is_idempotent(spark, sample_dir):
    cleaned = cleaners.clean_claims(read_raw_tables(spark, sample_dir).claims)
    string_df = cleaned.select(
        ROW_NO, *(F.col(name).cast("string") for name in CLAIMS.file_columns)
    )
    assert to_multiset(cleaners.clean_claims(string_df).collect()) == to_multiset(
        cleaned.collect()
    )


def test_check_warehouse_detects_all_violation_types(spark):
    tables = make_tables(
        spark,
        payers=[{}, {}],
        drugs=[{"formulary_tier": 6}],
        prescribers=[{}, {"prescriber_id": "R2"}],
        patients=[
            {"state": "Ohio", "age": None},
            {"patient_id": "P2", "state": "OH    "},
        ],
        claims=[{"claim_status": "Denied", "drug_id": "D9", "service_date": None}],
        dispensing_events=[{"ship_date": None, "delivery_date": "2000-01-01"}],
        audit_log=[{"log_id": 5, "action": "MERGE"}],
    )
    assert sorted(shown(check_warehouse(tables))) == [
        ("audit_log", "5", "action", "breaks_rule"),
        ("claims", "C1", "denial_reason", "breaks_rule"),
        ("claims", "C1", "drug_id", "unknown_parent"),
        ("claims", "C1", "service_date", "missing"),
        ("drugs", "D1", "formulary_tier", "breaks_rule"),
        ("patients", "P1", "state", "too_long"),
        ("payers", "Y1", "payer_id", "not_unique"),
        ("prescribers", "R1", "npi", "not_unique"),
        ("prescribers", "R2", "npi", "not_unique"),
    ]
