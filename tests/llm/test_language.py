"""Language identification, tested on two synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimloom.llm.language import NgramHasher, fit_language_model, identify_languages
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_words

SYLLABLES = {"aa": "ba de ki lo mu", "bb": "schö keit ung de ver"}


def test_feature_dot_products_match_presence_kernel():
    texts = ["The cat sat", "the hat, THE hat", "ünd 😀"]
    padded = [f" {text.lower()} " for text in texts]
    ngrams = [
        {t[i : i + n] for n in range(1, 5) for i in range(len(t) - n + 1)}
        for t in padded
    ]
    expected = [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngrams] for a in ngrams]
    (features,) = NgramHasher().presence(pa.array(texts))
    assert features @ features.T == pytest.approx(np.array(expected), abs=1e-5)


def test_classifies_unseen_and_edge_case_texts(spark):
    def make_text(seed, length):
        return " ".join(
            generate_words(seed, length, SYLLABLES["bb" if seed % 2 else "aa"])
        )

    train_df = make_documents(
        spark, [(n, make_text(n, 30)) for n in range(90)] + [(90, None), (91, "1 2")]
    )
    lang = F.expr("CASE WHEN doc_id % 7 > 0 THEN IF(doc_id % 2 = 0, 'aa', 'bb') END")
    model = fit_language_model(
        train_df.withColumn("lang", lang), docs_per_language=30, landmarks=32
    )
    unseen = [
        (100, make_text(100, 4)),
        (101, make_text(101, 4)),
        (None, make_text(2, 3) + make_text(103, 20_000)),
    ]
    predictions = identify_languages(
        make_documents(spark, unseen * 2 + list(enumerate(EDGE_CASE_TEXTS))), model
    )
    predictions = predictions.collect()
    assert [row[:2] for row in predictions[:6]] == [
        (100, "aa"),
        (101, "bb"),
        (None, "bb"),
    ] * 2
    assert [row.doc_id for row in predictions if row[1:] == ("und", 0)] == [0, 1, 2, 4]
    assert all(0 <= row.score <= 1 for row in predictions)


def test_predicts_undetermined_without_training_data(spark):
    empty_df = make_documents(spark, []).withColumn("lang", F.lit("aa"))
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    assert identify_languages(
        make_documents(spark, [(1, "word")]), model
    ).collect() == [(1, "und", 0)]
