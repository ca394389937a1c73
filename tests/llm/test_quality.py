"""Quality ranking, tested on synthetic low-quality text."""

import numpy as np
import pytest

from claimloom.llm.quality import fit_bradley_terry, grade_by_quantile, score_quality
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_words, table

FEATURES = "doc_id long, features array<float>"
LABELS = "doc_id long, quality int"


def test_bradley_terry_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(300, 2))
    pairs = rng.integers(300, size=(6000, 2))
    margins = (features[pairs[:, 0]] - features[pairs[:, 1]]) @ [2, -1]
    pairs = np.where(
        (margins > rng.logistic(size=len(margins)))[:, None], pairs, pairs[:, ::-1]
    )
    weights = fit_bradley_terry(
        table(spark, enumerate(features.tolist()), FEATURES),
        table(spark, pairs.tolist(), "winner long, loser long"),
    )
    assert weights == pytest.approx([2, -1], abs=0.15)


def test_grades_bottom_quantile_as_low_quality_without_splitting_ties(spark):
    features = table(
        spark, enumerate([[1.0], [2.0], [3.0], [3.0], [4.0]] * 2), FEATURES
    )
    for quantile, expected_count in ((0.0, 0), (0.4, 4), (0.7, 4), (0.8, 8)):
        assert (
            grade_by_quantile(features, [1.0], quantile).filter("predicted = 0").count()
            == expected_count
        )


def test_detects_unlabelled_low_quality_text_and_scores_edge_cases(spark):
    def make_text(seed):
        separator = " " if seed % 4 else (" ### ", "!! ", " buy buy buy ")[seed % 3]
        return separator.join(generate_words(seed, 20 + seed % 50))

    rows = [(n, make_text(n)) for n in range(200)] + [
        (None, text) for text in EDGE_CASE_TEXTS
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(100)] * 2 + [
        (100, None),
        (None, 0),
        (999, 0),
    ]
    scored = score_quality(
        make_documents(spark, rows), table(spark, labels, LABELS)
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert all(
        row.predicted == (row.doc_id % 4 > 0)
        for row in scored
        if row.doc_id is not None
    )


def test_single_class_labels_produce_equal_scores(spark):
    labels = table(spark, [(1, 1)], LABELS)
    assert sorted(
        score_quality(make_documents(spark, [(1, "a"), (2, None)]), labels).collect()
    ) == [
        (1, 0.5, 1),
        (2, 0.5, 1),
    ]
    assert score_quality(make_documents(spark, []), labels).isEmpty()
