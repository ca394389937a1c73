"""Top-k inner-product search, checked against brute-force scoring."""

import math

import numpy as np
import pytest

from claimloom.llm.search import BlockSizes, quantize, top_inner_products
from tests.llm.support import table

INVALID_EMBEDDINGS = [None, [1.0, None], [math.nan, 1.0], [math.inf], [3e38]]


def search(spark, embeddings, k=5, blocks=BlockSizes()):
    embeddings_df = table(spark, embeddings, "vec_id long, embedding array<float>")
    vectors = quantize(embeddings_df.selectExpr("*", "0 AS vector", "0 AS score"))
    return sorted(
        top_inner_products(
            vectors.filter("vec_id % 7 = 0"), vectors, k, blocks
        ).collect()
    )


def top_k_by_brute_force(embeddings):
    vectors = np.floor(
        256 * np.array([[*row, *[0] * (8 - len(row))] for row in embeddings])
    )
    for query_id in range(0, len(vectors), 7):
        scores = (vectors @ vectors[query_id]).astype(int).tolist()
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(ranked[:5], 1)
        )


@pytest.mark.parametrize("blocks", [BlockSizes(), BlockSizes(queries=60, vectors=300)])
def test_pruning_is_exact_with_ties_duplicates_and_varying_lengths(spark, blocks):
    rng = np.random.default_rng(2)
    continuous = (
        rng.normal(size=(900, 8)) * 0.6 ** np.arange(8) * rng.lognormal(size=(900, 1))
    )
    discrete = rng.integers(-1, 2, (200, 8)) * 4
    valid_embeddings = (
        np.vstack([continuous, discrete, [continuous[3]] * 400])
        .astype(np.float32)
        .tolist()
    )
    valid_embeddings += [[0.0] * 8] * 7 + [[], [-9.0, 2.0]] * 7
    rows = [
        *enumerate(valid_embeddings + INVALID_EMBEDDINGS * 7),
        (0, valid_embeddings[0]),
        (None, valid_embeddings[1]),
    ]
    assert search(spark, rows, blocks=blocks) == list(
        top_k_by_brute_force(valid_embeddings)
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    assert search(spark, [(0, [1.0]), (1, [-0.001]), (2, [0.0])]) == [
        (0, 1, 2, 0),
        (0, 2, 1, -256),
    ]
    assert search(spark, []) == []
