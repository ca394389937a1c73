"""Fuzzy benchmark matching, checked against a reference edit distance on synthetic items."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimloom.llm.decontamination import (
    MatchConfig,
    contamination_report,
    drop_contaminated,
    find_items,
)
from claimloom.llm.edit_search import find_closest_passage
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_words,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def closest_match_by_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min((edits, end) for end, edits in enumerate(row))


@given(st.text("abc", min_size=1, max_size=70), st.text("abc", max_size=90))
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    assert find_closest_passage(pattern, text) == closest_match_by_edit_distance(
        pattern, text
    )


def test_meets_target_recall_at_max_edit_distance(spark):
    items = [generate_words(n, 5 + n) for n in range(60)]
    texts, expected = [], set()
    for doc_id in range(600):
        item = items[doc_id % 60]
        exceeds_max_edits = doc_id >= 540
        passage = apply_random_edits(
            item, len(item) // (2 if exceeds_max_edits else 5), doc_id
        )
        texts.append(
            generate_words(1000 + doc_id, doc_id % 7)
            + passage
            + generate_words(2000 + doc_id, doc_id % 3)
        )
        edits, end = closest_match_by_edit_distance(item, texts[-1])
        if edits <= len(item) // 5:
            expected.add((doc_id, doc_id % 60, edits, end))
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    matches = find_items(
        docs, table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    ).collect()
    assert set(map(tuple, matches)) <= expected
    assert len(matches) >= 0.99 * len(expected) >= 530


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(index_bytes=100)])
def test_handles_edge_case_rows_and_sharded_benchmark_index(spark, matching):
    question = "Which planet is third from the sun?"
    items = [
        (1, question),
        (1, question),
        (2, question),
        (None, "zebra"),
        (3, None),
        (4, "?!"),
    ]
    contaminated = [
        "filler " * 30_000 + "WHICH planet, is third\nfrom the Sun",
        "A zebra.",
    ]
    partial_matches = ["so which planet is", "third from the sun"]
    docs = make_documents(
        spark, enumerate(contaminated + partial_matches + EDGE_CASE_TEXTS)
    )
    benchmark = table(spark, items, ITEMS_SCHEMA)
    report = sorted(contamination_report(docs, benchmark, matching).collect())
    assert report[:2] == [(0, True, 2, 0), (1, True, 1, 0)]
    assert report[2:] == [(n, False, 0, None) for n in range(2, 12)]
    filtered_df = drop_contaminated(docs, benchmark, matching)
    assert (filtered_df.count(), filtered_df.columns[2:]) == (
        10,
        list(CONFLICTING_COLUMNS),
    )
    assert find_items(docs, benchmark.limit(0)).isEmpty()
    assert find_items(docs.limit(0), benchmark).isEmpty()
