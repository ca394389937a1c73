"""Near-duplicate grouping, checked against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from claimloom.llm import near_duplicates
from claimloom.llm.minhash import SimilarityConfig, filter_candidates
from claimloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_words,
)


def groups_by_brute_force(texts, shingle_size, threshold_pct):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = list(map(get_shingles, texts))
    groups = [{n} for n in range(len(texts))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    return [
        (n, len(shingle_sets[n]), min(ids), n == min(ids))
        for n, ids in enumerate(groups)
    ]


def make_corpus():
    base = generate_words(0, 120)
    chain = [generate_words(1, 100)]
    boundary_base = generate_words(2, 22)
    for step in range(15):
        chain.append(apply_random_edits(chain[-1], 1, step))
    cluster = [apply_random_edits(base, 1 + n % 6, n) for n in range(120)]
    # Pairs of cluster outliers that are near-duplicates only of each other.
    outlier_duplicates = [
        apply_random_edits(cluster[n], 1, n + 1) for n in range(5, 120, 12)
    ]
    boundary_cases = [
        boundary_base,
        boundary_base[:19],
        boundary_base[:15],
        [word.upper() for word in boundary_base],
    ]
    unrelated = [generate_words(n, 30) + base[:40] for n in range(10, 40)]
    texts = (
        cluster
        + chain[::2]
        + chain[1::2]
        + outlier_duplicates
        + [base] * 60
        + boundary_cases
        + unrelated
    )
    return (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["ONE\n", "É", "é", "a b", "a\tb"]
    )


@pytest.mark.parametrize(
    ("width", "percent", "chunk_words"), [(3, 85, 5_000), (5, 80, 500_000)]
)
def test_groups_match_brute_force_regardless_of_tile_size(
    spark, width, percent, chunk_words
):
    docs = make_documents(spark, enumerate(make_corpus()))
    groups = near_duplicate_groups(
        docs, SimilarityConfig(width, percent / 100), chunk_words
    )
    assert sorted(groups.collect()) == groups_by_brute_force(
        make_corpus(), width, percent
    )


def test_templated_pages_skip_pairwise_comparison(spark, monkeypatch):
    texts = [
        " ".join(generate_words(0, 100) + [f"{n}-{word}" for word in range(26)])
        for n in range(400)
    ]
    texts += [f"{text} again" for text in texts[:5]]
    original_fn = near_duplicates._meeting_tiles
    compared_ids = set()

    def spy(members, chunk_words):
        compared_ids.update(
            row.doc_id for row in members.filter("family = 0").collect()
        )
        return original_fn(members, chunk_words)

    monkeypatch.setattr(near_duplicates, "_meeting_tiles", spy)
    groups = near_duplicate_groups(
        make_documents(spark, enumerate(texts)), chunk_words=5_000
    )
    assert sorted(groups.collect()) == groups_by_brute_force(texts, 5, 80)
    assert len(compared_ids) <= 10


def test_pruning_respects_miss_probability_and_drops_dissimilar_pairs():
    def estimate_pass_rate(jaccard, config):
        mismatches = np.random.default_rng(1).random((20_000, config.hashes)) > jaccard
        signatures = np.vstack([np.zeros(config.hashes), mismatches]).astype(np.uint8)
        return (
            len(filter_candidates(signatures, 0, np.arange(1, 20_001), config)) / 20_000
        )

    assert estimate_pass_rate(0.8, SimilarityConfig()) == 1
    assert 0.99 <= estimate_pass_rate(0.8, SimilarityConfig(miss_probability=0.01)) < 1
    assert estimate_pass_rate(0.5, SimilarityConfig()) < 0.001
    with pytest.raises(ValueError, match="miss probability"):
        SimilarityConfig(threshold=0.01)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (-3, "A  b"),
        (None, "c"),
        (7, None),
        (8, None),
        (8, "d"),
    ]
    deduplicated_df = drop_near_duplicates(make_documents(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (-3, "A  b"),
        (7, None),
        (8, "d"),
    ]
