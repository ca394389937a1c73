"""Tokenization and sequence packing, checked with round trips and exhaustive search."""

import os
import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack,
    plan_sequences,
)
from claimloom.llm.tokens import Encoder, token_pieces
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_words, table

TEXTS = [
    "It's  <|endoftext|> İSTANBUL, ΑΣ. e\u0301 \u0301a 1234... \x1c \u00a0 \u3000",
    *(" ".join(generate_words(n, 3 * n)) + "." for n in range(40)),
]


@pytest.fixture
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


def encode_with_tokenizer(tokenizer_path, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_caching_and_eviction_preserve_token_ids(tokenizer_dir, name):
    encoder = Encoder(tokenizer_dir / name, max_known=500)
    for texts in (TEXTS[:9], [""], TEXTS[5:], TEXTS[:9]):
        ids, offsets = encoder.encode(pa.array(texts))
        encoded = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert encoded == encode_with_tokenizer(tokenizer_dir / name, texts)


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 40),
)
def test_subset_sum_solution_is_optimal(length_counts, capacity):
    totals = map(
        sum, product(*(range(0, n * k + 1, n) for n, k in length_counts.items()))
    )
    solution = solve_subset_sum(sorted(length_counts), length_counts, capacity)
    assert solution <= Counter(length_counts)
    assert sum(solution.elements()) == max(
        total for total in totals if total <= capacity
    )


def test_plan_for_billions_of_pieces_is_compact_with_negligible_padding():
    rng = random.Random(1)
    histogram = Counter({n: rng.randrange(1, 10**9 // n) for n in range(1, 513)})
    plan = plan_sequences(histogram, 512)
    planned = sum(
        (Counter({n: k * repeats for n, k in p.items()}) for p, repeats in plan),
        Counter(),
    )
    assert planned == histogram and len(plan) < 3 * 512
    assert all(sum(pattern.elements()) <= 512 for pattern, _ in plan)
    assert 512 * sum(repeats for _, repeats in plan) < 1.0001 * sum(
        n * k for n, k in histogram.items()
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_dir):
    tokenizer_path = tokenizer_dir / "word_bpe_49k.json"
    texts = TEXTS + EDGE_CASE_TEXTS + ["a " * 63, "a " * 64]
    docs = make_documents(spark, [*enumerate(texts), (0, texts[0]), (None, "no id")])
    packed_df = pack(
        token_pieces(docs, tokenizer_path, capacity=64, end_id=1), capacity=64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    restored = [[] for _ in texts]
    for piece in sorted(packed_df.collect()):
        assert piece.start == len(restored[piece.doc_id]) == 64 * piece.piece
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    assert restored == [
        [*ids, 1] for ids in encode_with_tokenizer(tokenizer_path, texts)
    ]
    lengths = list(map(len, sequences.values()))
    assert max(lengths) <= 64 and sum(lengths) == sum(map(len, restored))
    assert len(lengths) <= sum(lengths) / 64 + 4


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack(table(spark, [(1, 0, 9)], "doc_id long, piece int, length long"), 8)
