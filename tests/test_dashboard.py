"""Tests for dashboard filters, labels and handling of uncleaned input."""

import pytest

from claimloom.dashboard import charts, explore, quality, views
from claimloom.dashboard.selection import Selection
from claimloom.sources.tables import cast_raw_tables
from tests.support import make_tables, make_dict_rows, raw, shown
from tests.test_reports import EXAMPLE_TABLES


def files(spark, **rows_by_table):
    return cast_raw_tables(make_tables(spark, raw, **rows_by_table))


def build_kpi_cards(delivery, selection=Selection()):
    return charts.kpi_cards(views.claim_facts(delivery, selection))


def test_default_selection_excludes_reversed_claims(spark):
    assert shown(build_kpi_cards(files(spark, **EXAMPLE_TABLES))) == [
        (5, 3, 1, 60.0, "1050.00", "230.01", "5", "3", "1", "60.0%", "$0.0M", "$0.0M")
    ]


@pytest.mark.parametrize(
    ("selection", "claim_ids"),
    [
        (Selection(statuses=["Reversed"]), ["C6"]),
        (Selection(years=[2022], therapy_areas=["Oncology"]), ["C3", "C4"]),
        (Selection(payer_types=["Commercial"], statuses=["Approved"]), ["C1", "C2"]),
        (Selection(years=[]), []),
    ],
)
def test_selection_filters_enriched_view_and_facts_consistently(
    spark, selection, claim_ids
):
    delivery = files(spark, **EXAMPLE_TABLES)
    filtered_df = views.filter_claims(views.enrich_claims(delivery), selection)
    assert sorted(row.claim_id for row in filtered_df.collect()) == claim_ids
    assert build_kpi_cards(delivery, selection).first().total == len(claim_ids)


def test_labels_round_half_to_even(spark):
    amounts = {"billed_amount_usd": "1250000", "paid_amount_usd": "-350000"}
    denied_claim = {
        "claim_status": "Denied",
        "billed_amount_usd": "x",
        "paid_amount_usd": "",
    }
    labels = build_kpi_cards(files(spark, claims=[amounts] + [denied_claim] * 15))
    assert shown(labels, "approval_rate_label", "billed_label", "paid_label") == [
        ("6.2%", "$1.2M", "$-0.4M")
    ]


def test_duplicate_keys_are_counted_without_materializing_join_fanout(spark):
    duplicates = [{}] * 1000
    delivery = files(
        spark, claims=duplicates, patients=duplicates, prescribers=duplicates
    )
    assert shown(build_kpi_cards(delivery), "total_label", "paid_label") == [
        ("1,000,000,000", "$80000.0M")
    ]
    assert explore.claims_sample(delivery, Selection()).count() == 50


def test_sample_orders_join_duplicates_by_drug_patient_and_payer_source_order(spark):
    delivery = files(
        spark,
        drugs=make_dict_rows("brand_name", ("z",), ("a",)),
        patients=[{}, {}],
        payers=make_dict_rows("payer_name", ("y",), ("b",)),
    )
    sample = explore.claims_sample(delivery, Selection(), n=6)
    assert shown(sample, "position", "brand_name", "payer_name") == [
        (1, "z", "y"),
        (2, "z", "b"),
        (3, "z", "y"),
        (4, "z", "b"),
        (5, "a", "y"),
        (6, "a", "b"),
    ]


def test_quality_score_is_unhealthy_when_one_of_five_checks_fails(spark):
    checks = quality.quality_checks(
        files(spark, patients=[{"state": "N/A"}], claims=[{}] * 3)
    )
    assert shown(checks)[-1] == ("Patients with missing state", 3, "Review")
    assert shown(quality.quality_score(checks)) == [(3, 4, 5, 80.0, False)]
    assert quality.quality_score(quality.quality_checks(files(spark))).first().healthy


def test_histogram_bins_start_at_multiples_of_bin_width(spark):
    events = [{"refill_number": text} for text in ("-4", "-1", "0", "2.9", "3", "?")]
    facts = views.dispensing_facts(files(spark, dispensing_events=events))
    assert sorted(shown(charts.refill_histogram(facts, 3))) == [
        (-6, 1),
        (-3, 1),
        (0, 2),
        (3, 1),
    ]
    with pytest.raises(ValueError, match="bin width"):
        charts.refill_histogram(facts, 0)
