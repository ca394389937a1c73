"""Tests for report values and row order against hand-calculated results for six claims."""

import pytest

from claimloom.reports import dispensing, quality, spend
from tests.support import make_tables, make_dict_rows, shown

EXAMPLE_TABLES = {
    "drugs": make_dict_rows(
        "drug_id brand_name therapy_area",
        ("D1", "Alpha", "Immunology"),
        ("D2", "Beta", "Oncology"),
    ),
    "payers": make_dict_rows(
        "payer_id payer_name payer_type",
        ("Y1", "North", "Commercial"),
        ("Y2", "South", "Government"),
    ),
    "patients": make_dict_rows(
        "patient_id state insurance_type",
        ("P1", "PA", "Commercial"),
        ("P2", "FL", "Medicaid"),
    ),
    "claims": make_dict_rows(
        """claim_id patient_id drug_id payer_id service_date claim_status
        billed_amount_usd paid_amount_usd patient_copay_usd diagnosis_code denial_reason""",
        ("C1", "P1", "D1", "Y1", "2022-01-10", "Approved", "100", "80", "8", "X", None),
        (
            "C2",
            "P1",
            "D1",
            "Y1",
            "2022-02-10",
            "Approved",
            "200",
            "150.01",
            "15.01",
            "X",
            None,
        ),
        ("C3", "P2", "D2", "Y2", "2022-03-31", "Denied", "300", "0", "0", "X", "Limit"),
        ("C4", "P2", "D2", "Y2", "2022-07-01", "Approved", "400", "0", "0", None, None),
        ("C5", "P2", "D1", "Y1", "2022-12-31", "Pending", "50", "0", "0", "X", None),
        (
            "C6",
            "P1",
            "D2",
            "Y2",
            "2023-01-01",
            "Reversed",
            "150",
            "160",
            "0",
            "X",
            None,
        ),
    ),
    "dispensing_events": make_dict_rows(
        """dispense_id claim_id delivery_method refill_number
        days_to_ship days_to_deliver delivery_date""",
        ("E1", "C1", "Mail", "0", "1", "2", "2022-01-12"),
        ("E2", "C2", "Mail", "1", "3", "7", "2022-02-17"),
        ("E3", "C2", "Office", "2", "5", "8", "2022-02-18"),
        ("E4", "C4", "Office", "0", "2", None, None),
    ),
}

EXPECTED_REPORT_ROWS = {
    spend.executive_summary: [
        (6, 3, 1, 1, "50.00", "1200.00", "390.01", "7.67", "32.50")
    ],
    spend.therapy_monthly_trend: [
        ("2022-01-01", "Immunology", 1, "100.00", "80.00", "100.00"),
        ("2022-02-01", "Immunology", 1, "200.00", "150.01", "200.00"),
        ("2022-03-01", "Oncology", 1, "300.00", "0.00", "300.00"),
        ("2022-07-01", "Oncology", 1, "400.00", "0.00", "400.00"),
        ("2022-12-01", "Immunology", 1, "50.00", "0.00", "50.00"),
        ("2023-01-01", "Oncology", 1, "150.00", "160.00", "150.00"),
    ],
    spend.top_drugs: [
        (
            "D1",
            "Alpha",
            "alphamab",
            "Immunology",
            "Maker",
            3,
            2,
            "230.01",
            "115.01",
            "58.98",
        ),
        (
            "D2",
            "Beta",
            "alphamab",
            "Oncology",
            "Maker",
            3,
            1,
            "160.00",
            "0.00",
            "41.02",
        ),
    ],
    spend.denial_breakdown: [("Beta", "Limit", 1, "100.00")],
    spend.payer_mix: [
        ("Y1", "North", "Commercial", 3, "350.00", "230.01", "11.51", "0.00"),
        ("Y2", "South", "Government", 3, "850.00", "160.00", "0.00", "33.33"),
    ],
    spend.top_prescribers: [],
    spend.claims_by_state: [
        ("FL", 3, 1, "0.00", "0.00", "33.33"),
        ("PA", 3, 1, "390.01", "115.01", "0.00"),
    ],
    spend.quarterly_trend: [
        (2022, 1, 3, 2, "600.00", "230.01", None),
        (2022, 3, 1, 1, "400.00", "0.00", "-230.01"),
        (2022, 4, 1, 0, "50.00", "0.00", "0.00"),
        (2023, 1, 1, 0, "150.00", "160.00", "160.00"),
    ],
    dispensing.dispensing_performance: [
        ("Mail", 2, "2.00", "4.50", "4.5", 0, "0.00"),
        ("Office", 2, "3.50", "8.00", "8.0", 1, "50.00"),
    ],
    dispensing.refill_adherence: [
        ("Immunology", 1, "3.00", "2.00", "380.02", 1, "100.00"),
        ("Oncology", 1, "1.00", "0.00", "0.00", 0, "0.00"),
    ],
    quality.warehouse_quality: [
        ("claims_missing_diagnosis", 1),
        ("claims_paid_exceeds_billed", 1),
        ("dispensing_missing_delivery_date", 1),
        ("claims_approved_zero_paid", 1),
        ("patients_missing_state", 0),
    ],
}


@pytest.mark.parametrize(
    "report", EXPECTED_REPORT_ROWS, ids=lambda report: report.__name__
)
def test_report_returns_expected_rows(spark, report):
    assert (
        shown(report(make_tables(spark, **EXAMPLE_TABLES)))
        == EXPECTED_REPORT_ROWS[report]
    )


def test_top_drugs_breaks_ties_by_lowest_id_and_computes_share_of_total_spend(spark):
    drugs = [{"drug_id": f"D{number:02d}"} for number in reversed(range(11))]
    result_df = spend.top_drugs(make_tables(spark, drugs=drugs, claims=drugs))
    assert shown(result_df, "drug_id", "pct_of_total_spend") == [
        (f"D0{n}", "9.09") for n in range(10)
    ]


def test_top_prescribers_requires_at_least_ten_claims(spark):
    prescribers = [{"prescriber_id": "nine"}, {"prescriber_id": "ten"}]
    claims = prescribers * 9 + [{"prescriber_id": "ten", "patient_id": "P2"}]
    result_df = spend.top_prescribers(
        make_tables(spark, prescribers=prescribers, claims=claims)
    )
    assert shown(result_df, "prescriber_id", "total_claims", "unique_patients") == [
        ("ten", 10, 2)
    ]


def test_tables_can_be_queried_with_sql(spark):
    make_tables(spark, **EXAMPLE_TABLES).create_views()
    assert spark.sql("SELECT * FROM claims JOIN drugs USING (drug_id)").count() == 6
