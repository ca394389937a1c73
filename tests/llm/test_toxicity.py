"""Deobfuscation and toxicity scoring, tested on synthetic plain and obfuscated insults."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm import characters
from claimloom.llm.deobfuscation import viterbi_decode, build_lattice, restore_texts
from claimloom.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    table,
)

INSULTS = ["idiot", "stupid", "loser"]


@pytest.fixture(scope="module")
def model(spark):
    def make_text(seed):
        insults = [INSULTS[seed % 3], INSULTS[seed // 3 % 3]] if seed % 4 == 0 else []
        return " ".join([*generate_words(seed, 30), "a good book", *insults])

    docs = make_documents(
        spark, [(n, make_text(n)) for n in range(400)] + [(400, None), (401, "")]
    )
    labels = [(n, int(n % 4 == 0)) for n in range(1, 402)]
    labels += [(0, None), (None, 1), (4, 1), (999, 1)]
    return fit_toxicity_model(docs, table(spark, labels, "doc_id long, toxic int"))


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    expected = {
        "1d10t, $TUP1D l0s3r!": "idiot, stupid loser!",
        "good i d i o t book s.t.u.p.i.d": "good idiot book stupid",
        "stuuuupid loooserrrr goooood": "stupid loser good",
        "A good\nbook (2024): 1 2 3, $15.": "a good book (2024): 1 2 3, $15.",
        None: "",
    }
    restored_df = restore_texts(
        make_documents(spark, enumerate(expected)), model.characters
    )
    assert [row.text for row in restored_df.collect()] == list(expected.values())


@pytest.mark.parametrize("word", ["1d!0t", "b00k-a", "l1l1ll", "s.t$$"])
def test_viterbi_finds_minimum_cost_path(model, word):
    code_points = characters.code_points(pa.array([word]))
    candidates, costs = build_lattice(code_points, np.arange(len(code_points)))
    lattice = [
        {
            candidate: cost
            for candidate, cost in zip(*arcs, strict=True)
            if cost < np.inf
        }
        for arcs in zip(candidates, costs, strict=True)
    ]

    def compute_path_cost(path):
        total = sum(
            arcs[candidate] for arcs, candidate in zip(lattice, path, strict=True)
        )
        context = np.array([characters.WORD_START])
        for symbol in characters.encode_symbols(np.array([c for c in path if c]))[
            :, None
        ]:
            total += model.characters.surprise(context, symbol)[0]
            context = characters.advance_contexts(context, symbol)
        return total

    best_path = viterbi_decode(
        candidates, costs, np.array([len(code_points)]), model.characters
    )
    assert compute_path_cost(best_path) == pytest.approx(
        min(map(compute_path_cost, product(*lattice)))
    )


def test_obfuscation_does_not_change_score_and_edge_cases_are_non_toxic(spark, model):
    filler = " ".join(generate_words(1000, 20))
    toxic = [
        f"{filler} idiot stupid",
        f"{filler} 1d1o7 s t u p i d",
        filler * 50 + " l0ser" * 40,
    ]
    docs = make_documents(
        spark, [*enumerate(toxic + EDGE_CASE_TEXTS), (None, filler), (None, filler)]
    )
    rows = score_toxicity(docs, model).collect()
    assert [row.predicted for row in rows] == [1] * 3 + [0] * 10
    assert rows[0].score == rows[1].score
    filtered_df = drop_toxic(docs, model)
    assert (filtered_df.count(), filtered_df.columns[2:]) == (
        10,
        list(CONFLICTING_COLUMNS),
    )


def test_predicts_non_toxic_without_labels(spark):
    docs = make_documents(spark, [(1, "idiot")])
    model = fit_toxicity_model(docs, table(spark, [], "doc_id long, toxic int"))
    assert score_toxicity(docs, model).first().predicted == 0
