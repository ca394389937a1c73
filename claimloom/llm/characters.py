"""A character-level n-gram language model of the words in a corpus.

The model predicts each letter, or the end of the word, from the previous four symbols, interpolated
with lower-order estimates. It is trained on the full corpus. Counts are hashed into a fixed-size
table, so the model can be broadcast regardless of corpus size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimloom.llm.arrays import GOLDEN_RATIO_64
from claimloom.llm.documents import select_texts
from claimloom.llm.tasks import chunk_slices, aggregate_array
from claimloom.llm.words import Words

_ORDER = 5
_SYMBOL_BITS = 12
_TABLE_BITS = 21
_SYMBOL_MASK = np.uint64((1 << _SYMBOL_BITS) - 1)
_SUFFIX_MASKS = [
    np.uint64((1 << _SYMBOL_BITS * length) - 1) for length in range(1, _ORDER + 1)
]
# Smoothing: the pseudocount given to the lower-order estimate, and the base probability.
_PRIOR_WEIGHT = 2.0
_UNSEEN_PROBABILITY = 0.01

# All non-letters map to WORD_BREAK. A context is the preceding symbols bit-packed into one integer.
WORD_BREAK = np.uint64(1)
WORD_START = np.uint64(
    sum(1 << _SYMBOL_BITS * position for position in range(_ORDER - 1))
)


def code_points(words: pa.Array) -> np.ndarray:
    """Return the Unicode code points of all words, with a newline after each word."""
    lines = Words.joined(words, "\n").decode() + "\n" * bool(len(words))
    return np.frombuffer(lines.encode("utf-32-le"), np.uint32)


def encode_symbols(characters: np.ndarray) -> np.ndarray:
    """Map code points to model symbols. Letters of large scripts may collide."""
    code_range = np.arange(characters.max(initial=0) + 1, dtype=np.uint32)
    symbol_table = np.where(
        np.strings.isalpha(code_range.view("<U1")),
        2 + code_range % (_SYMBOL_MASK - 1),
        WORD_BREAK,
    )
    return symbol_table.take(characters)


def advance_contexts(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Shift each symbol into its context, resetting the context at word breaks."""
    extended = (contexts << _SYMBOL_BITS | symbols) & _SUFFIX_MASKS[-2]
    return np.where(symbols == WORD_BREAK, WORD_START, extended)


def _count_table_indices(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the count table indices of the n-grams and of their contexts."""
    key_arrays = ngrams, ngrams & ~_SYMBOL_MASK
    return tuple(
        (keys * GOLDEN_RATIO_64 >> 64 - _TABLE_BITS).view(np.int64)
        for keys in key_arrays
    )


class CharacterModel(NamedTuple):
    counts: np.ndarray

    def surprise(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's negative log probability, or 0 for a word break at a word start."""
        ngrams = contexts << _SYMBOL_BITS | symbols
        probability = _UNSEEN_PROBABILITY
        for suffix_mask in _SUFFIX_MASKS:
            ngram_counts, context_counts = (
                self.counts[indices]
                for indices in _count_table_indices(ngrams & suffix_mask)
            )
            ngram_counts = np.minimum(ngram_counts, context_counts)
            probability = (ngram_counts + _PRIOR_WEIGHT * probability) / (
                context_counts + _PRIOR_WEIGHT
            )
        return np.where(
            (symbols == WORD_BREAK) & (contexts == WORD_START), 0, -np.log(probability)
        )


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit the model on words that are alphabetic after stripping surrounding punctuation."""

    def add_counts(batch, acc):
        for chunk in chunk_slices(batch["text"]):
            ngrams, weights = _count_char_ngrams(Words.of(batch["text"][chunk]))
            for suffix_mask in _SUFFIX_MASKS:
                for indices in _count_table_indices(ngrams & suffix_mask):
                    np.add.at(acc, indices, weights)

    counts = aggregate_array(
        select_texts(docs).select("text"), add_counts, 1 << _TABLE_BITS
    )
    return CharacterModel(counts.astype(np.float32))


def _count_char_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct highest-order n-grams of the alphabetic words and their counts."""
    normalized = pc.utf8_lower(pc.ascii_trim(words.vocabulary, ".,;:!?\"'()"))
    is_alpha = pc.utf8_is_alpha(normalized)
    word_counts = np.bincount(words.codes, minlength=len(normalized))[
        np.asarray(is_alpha)
    ]
    # Left-pad each word with spaces so that its first letter has the WORD_START context.
    padded = pc.binary_join_element_wise(
        " " * (_ORDER - 1), normalized.filter(is_alpha), ""
    )
    characters = code_points(padded)
    symbols = encode_symbols(characters)
    ngrams = np.zeros(len(characters), np.uint64)
    for lag in range(_ORDER):
        ngrams |= np.roll(symbols, lag) << _SYMBOL_BITS * lag
    non_padding = characters != ord(" ")
    encoded = pa.array(ngrams[non_padding]).dictionary_encode()
    weights = np.repeat(word_counts, pc.utf8_length(padded).to_numpy() + 1)[non_padding]
    return encoded.dictionary.to_numpy(), np.bincount(
        encoded.indices.to_numpy(), weights
    )
