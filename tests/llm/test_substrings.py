"""Substring deduplication, checked against a brute-force index of all sliding windows."""

import random

import pytest

from claimloom.llm.strands import FingerprintConfig
from claimloom.llm.substrings import remove_repeats, repeated_spans, without_repeats
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_words,
)


def words_of(text):
    return (text or "").encode().split()


def deduplicate_by_brute_force(texts, window):
    first_doc_ids = {}
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        yield doc_id, [
            w for i, w in enumerate(words) if i not in removed_positions
        ], len(words), len(removed_positions)


@pytest.mark.parametrize(
    ("window", "sieve"),
    [
        (13, FingerprintConfig()),
        (6, FingerprintConfig(block_bytes=20_000, fingerprint_bits=7)),
    ],
)
def test_deduplication_is_exact_despite_fingerprint_collisions(spark, window, sieve):
    rng = random.Random(window)
    passage = generate_words(0, 200)
    low_entropy = [rng.choices("abc" if window < 9 else "ab", k=80) for _ in range(30)]
    near_duplicates = [
        generate_words(n, n % 5) + apply_random_edits(passage, n % 4, n)
        for n in range(40)
    ]
    texts = [
        " ".join(words) for words in low_entropy + near_duplicates
    ] + EDGE_CASE_TEXTS * 2
    rows = remove_repeats(
        make_documents(spark, enumerate(texts)), window, sieve
    ).collect()
    result = sorted((r.doc_id, words_of(r.text), r.n_words, r.n_removed) for r in rows)
    assert result == list(deduplicate_by_brute_force(texts, window))


def test_path_compaction_stops_at_branch_points(spark):
    passage = [f"w{i}" for i in range(1000)]
    texts = [
        ["start", *passage],
        ["x", "y", *passage, "z"],
        passage[:600],
        generate_words(1, 20) * 3,
    ]
    spans = repeated_spans(
        make_documents(spark, enumerate(map(" ".join, texts))), window=5
    )
    assert sorted(spans.collect()) == [
        (1, 2, 600, 0, 1),
        (1, 598, 404, 0, 597),
        (2, 0, 600, 0, 1),
    ]


def test_preserves_columns_and_whitespace_of_remaining_text(spark):
    rows = [
        (1, " a b c "),
        (2, "p\n\nq a  b\nc r"),
        (3, "a b c"),
        (4, None),
        (None, "s"),
        (5, ""),
    ]
    deduplicated_df = without_repeats(make_documents(spark, rows * 2), window=3)
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected = [(1, " a b c "), (2, "p\n\nq r"), (4, None), (5, "")]
    assert sorted(row[:2] for row in deduplicated_df.collect()) == expected


@pytest.mark.parametrize("texts", [[], [None], ["a b c d", "e f g"]], ids=str)
def test_corpus_without_duplicates_is_unchanged(spark, texts):
    rows = remove_repeats(make_documents(spark, enumerate(texts)), window=3).collect()
    assert sorted(rows) == [
        (n, text, len(words_of(text)), 0) for n, text in enumerate(texts)
    ]
