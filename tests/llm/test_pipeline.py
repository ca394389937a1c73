"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import os

import pytest

import corpus_pipeline
from claimloom.sources.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents,
    apply_random_edits,
    generate_words,
    table,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer"
)

ITEM = generate_words(-1, 25, "qua xi zo")
PASSAGE = generate_words(9001, 60)
TOXIC_DOC_IDS = range(200, 240)
NEAR_COPY, SHARES_PASSAGE, LEAK = 301, 303, 304


def write_folder(spark, data_dir, texts):
    docs = make_documents(spark, texts.items()).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    labels = [(n, int(n in TOXIC_DOC_IDS)) for n in texts if n % 4]
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark = table(spark, [(1, " ".join(ITEM))], "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    words = {n: generate_words(n, 40) for n in range(200)}
    words |= {
        n: [*generate_words(n, 40), "idiot", "idiot" if n % 4 else "1d10t"]
        for n in TOXIC_DOC_IDS
    }
    words |= {
        300: generate_words(300, 200),
        NEAR_COPY: apply_random_edits(generate_words(300, 200), 2, 0),
    }
    words |= {
        302: generate_words(302, 50) + PASSAGE,
        SHARES_PASSAGE: PASSAGE + generate_words(303, 50),
    }
    words[LEAK] = generate_words(304, 30) + apply_random_edits(ITEM, 2, 0)
    texts = {n: " ".join(text) for n, text in words.items()} | {400: None, 401: ""}
    docs, expected_ids = write_folder(spark, tmp_path, texts), set(texts)

    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, [TOXIC_DOC_IDS, [NEAR_COPY], [], [LEAK]], strict=True
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), "test")
        expected_ids -= set(dropped_ids)
        assert docs.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "n_chars"]
        assert sorted(row.doc_id for row in docs.collect()) == sorted(expected_ids)
    expected_text = " ".join(generate_words(303, 50))
    changed_rows = [
        (r.doc_id, r.text, r.n_chars)
        for r in docs.collect()
        if r.text != texts[r.doc_id]
    ]
    assert changed_rows == [(SHARES_PASSAGE, expected_text, len(expected_text))]
    assert {
        row.doc_id for row in pack(spark, docs, str(tmp_path)).collect()
    } == expected_ids


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_folder(spark, tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
