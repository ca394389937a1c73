"""Named queries on the sample tables, checked against reference SQL or held-out labels."""

import pytest

from claimloom.llm import queries
from claimloom.specs import load_spec
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "name", ["near_duplicates", "nearest_vectors", "url_verdicts", "repeated_passages"]
)
def test_query_matches_sql_spec(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir), sample_dir, load_spec(name)
    )


@pytest.mark.parametrize(
    ("query", "table", "is_right", "least"),
    [
        (queries.document_languages, "documents", "lang_pred = lang", 0.99),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.95),
        (queries.quality_scores, "labels", "predicted = quality", 0.98),
    ],
)
def test_classifier_is_accurate_on_held_out_rows(
    spark, sample_dir, query, table, is_right, least
):
    ground_truth_df = queries.read_table(spark, sample_dir, table)
    joined_df = query(spark, sample_dir).join(ground_truth_df, "doc_id", "left")
    rows = joined_df.selectExpr(
        "score", "held_out", f"{is_right} AS is_right"
    ).collect()
    assert len(rows) == queries.read_table(spark, sample_dir, "documents").count()
    assert all(0 <= row.score <= 1 for row in rows)
    outcomes = [
        row.is_right for row in rows if row.held_out and row.is_right is not None
    ]
    assert sum(outcomes) >= least * len(outcomes) > 0
