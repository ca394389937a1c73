"""Tests for approximate aggregates against exact results and models against held-out outcomes."""

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimloom.catalog import QUERIES
from claimloom.defaults import SCORE_FROM
from claimloom.insights import sketches
from claimloom.models import outcomes, risk, segments
from claimloom.sources.folders import read_stored_tables
from claimloom.sources.store import TableStore
from tests.support import to_multiset, make_tables, make_dict_rows, run_sql, shown


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_patients_are_estimated_within_five_percent(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """SELECT therapy_area, grain, period, count(*), count(DISTINCT patient_id) FROM (
            SELECT *, unnest(['month', 'year', 'all']) AS grain,
                unnest([strftime(service_date, '%Y-%m'), strftime(service_date, '%Y'), 'all'])
                    AS period
            FROM claims JOIN drugs USING (drug_id)
        ) GROUP BY ALL""",
    )
    estimated = shown(QUERIES["approx_unique_patients"](spark, data_dir))
    for estimated_row, exact_row in zip(sorted(estimated), sorted(exact), strict=True):
        assert estimated_row[:4] == exact_row[:4]
        assert estimated_row[4] == pytest.approx(exact_row[4], rel=0.05, abs=2)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    claims = spark.range(300_000).selectExpr(
        "string(id) AS patient_id",
        "'D1' AS drug_id",
        "DATE '2024-01-01' AS service_date",
    )
    monthly = sketches.monthly_patient_sketches(
        make_tables(spark).replace(claims=claims)
    )
    assert len(monthly.first().patients) < 17_000
    assert sketches.unique_patients(monthly).first()[-1] == pytest.approx(
        300_000, rel=0.05
    )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """SELECT drug_id, list_sort(list(paid_amount_usd))
        FROM claims WHERE claim_status = 'Approved' GROUP BY ALL""",
    )
    estimated = QUERIES["approx_paid_percentiles"](spark, data_dir).collect()
    for row, (drug_id, amounts) in zip(sorted(estimated), sorted(exact), strict=True):
        assert row[:2] == (drug_id, len(amounts))
        for quantile, value in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            assert value in amounts
            assert bisect_left(amounts, value) <= (quantile + 0.002) * len(amounts) + 1
            assert bisect_right(amounts, value) >= (quantile - 0.002) * len(amounts) - 1


@pytest.mark.parametrize(
    ("model", "least_auc", "scored_ids"),
    [
        (
            outcomes.denial_risk_model,
            0.62,
            "SELECT claim_id FROM claims WHERE claim_status <> 'Reversed' AND service_date",
        ),
        (
            outcomes.late_delivery_model,
            0.78,
            "SELECT dispense_id FROM dispensing_events WHERE dispense_date",
        ),
    ],
    ids=["denials", "deliveries"],
)
def test_risk_models_meet_auc_and_calibration_thresholds_on_holdout(
    spark, sample_dir, store, model, least_auc, scored_ids
):
    scores = model(read_stored_tables(spark, sample_dir), SCORE_FROM, store).collect()
    _, expected_ids = run_sql(sample_dir, f"{scored_ids} >= '{SCORE_FROM}'")
    assert to_multiset(row[:1] for row in scores) == to_multiset(expected_ids)
    assert all(0 <= probability <= 1 for _, _, probability in scores)

    labeled = pd.DataFrame(scores, columns=["id", "outcome", "probability"]).dropna()
    is_positive = labeled.outcome.astype(bool)
    mean_rank = labeled.probability.rank()[is_positive].mean()
    auc = (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()
    assert auc >= least_auc
    assert labeled.probability.mean() == pytest.approx(is_positive.mean(), abs=0.04)
    expected_metrics = (
        len(labeled),
        auc,
        labeled.probability.mean(),
        is_positive.mean(),
    )
    assert tuple(store.read("quality").first()) == pytest.approx(
        expected_metrics, abs=0.001
    )
    assert sum(row.examples for row in store.read("calibration").collect()) == len(
        labeled
    )


def test_features_have_no_target_leakage(spark):
    def collect_features(**rows_by_table):
        tables = make_tables(spark, **rows_by_table)
        denial_df = outcomes.build_denial_examples(tables).select(
            *outcomes.DENIAL_FEATURES
        )
        delivery_df = outcomes.build_delivery_examples(tables).select(
            *outcomes.DELIVERY_FEATURES
        )
        return denial_df.collect() + delivery_df.collect()

    denied_claims = make_dict_rows(
        "claim_status denial_reason paid_amount_usd patient_copay_usd updated_at",
        ("Denied", "Limit", "0", "0", "2025-01-01"),
    )
    late_events = make_dict_rows(
        "ship_date delivery_date days_to_ship days_to_deliver pharmacist_notes created_at",
        ("2024-02-01", "2024-03-01", 22, 51, "lost", "2025-01-01"),
    )
    assert (
        collect_features(claims=denied_claims, dispensing_events=late_events)
        == collect_features()
    )


@pytest.mark.parametrize(
    ("statuses", "share"), [([], 0), (["Approved"], 0), (["Denied"], 1)]
)
def test_model_predicts_base_rate_when_a_class_is_missing(
    spark, store, statuses, share
):
    training_claims = [{"claim_status": status} for status in [*statuses, "Pending"]]
    scoring_claim = {
        "claim_id": "new",
        "service_date": SCORE_FROM,
        "claim_status": "Pending",
    }
    tables = make_tables(
        spark, claims=[*training_claims, scoring_claim | {"drug_id": "unknown"}]
    )
    assert shown(outcomes.denial_risk_model(tables, SCORE_FROM, store)) == [
        ("new", None, share)
    ]


def test_training_records_iterations_and_raises_if_not_converged(
    spark, store, monkeypatch
):
    examples = spark.range(600).selectExpr(
        "string(id % 6) AS kind", "id % 4 = 0 AS outcome"
    )
    risk.train(examples, ["kind"], store)
    assert 1 < store.read("model").first().iterations < risk.MAX_ITERATIONS
    monkeypatch.setattr(risk, "MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="not converged"):
        risk.train(examples, ["kind"], store)


def test_segments_are_compact_and_patients_map_to_nearest_centroid(
    spark, data_dir, store
):
    segments_df = segments.patient_segments(read_stored_tables(spark, data_dir), store)
    rows = segments_df.collect()
    _, expected_usage = run_sql(
        data_dir,
        """SELECT patient_id, count(*), count(DISTINCT drug_id), sum(paid_amount_usd),
            avg((claim_status = 'Denied')::INTEGER)
        FROM claims GROUP BY ALL""",
    )
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected_usage)

    points = np.array([row[1:5] for row in rows], dtype=float)
    points[:, :3] = np.log1p(points[:, :3].clip(0))
    points = (points - points.mean(0)) / points.std(0)
    assignments = np.array([row.segment for row in rows])
    centroids = np.array(
        [points[assignments == segment].mean(0) for segment in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == assignments).mean() >= 0.97
    assert ((points - centroids[assignments]) ** 2).sum() <= 0.4 * (points**2).sum()

    unassigned_df = segments_df.where(F.col("patient_id") == rows[0].patient_id).drop(
        "segment"
    )
    assert (
        segments.assign_segments(unassigned_df, TableStore(spark, store.root)).collect()
        == rows[:1]
    )


@pytest.mark.parametrize("patients", [0, 1, 7])
def test_identical_patients_share_one_segment(spark, store, patients):
    tables = make_tables(
        spark, claims=[{"patient_id": f"P{number}"} for number in range(patients)]
    )
    assert (
        shown(segments.patient_segments(tables, store), "segment") == [(0,)] * patients
    )


def test_two_different_patients_get_separate_segments(spark, store):
    tables = make_tables(spark, claims=[{}, {"patient_id": "P2"}, {"patient_id": "P2"}])
    assignments = shown(
        segments.patient_segments(tables, store), "patient_id", "segment"
    )
    assert dict(assignments) == {"P1": 0, "P2": 1}
