"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modeled as a noisy channel. Each character can be kept, replaced with a lookalike
letter, or deleted, and each candidate has a cost. The candidates for a word form a lattice, and
Viterbi decoding finds the most likely path under the combined channel and character models. The
lattices of all distinct words in a batch are decoded together with vectorized operations.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimloom.llm.arrays import concat_ranges, run_starts
from claimloom.llm.characters import (
    WORD_BREAK,
    WORD_START,
    CharacterModel,
    advance_contexts,
    code_points,
    encode_symbols,
)
from claimloom.llm.tasks import apply_text_udf, share
from claimloom.llm.words import Words

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Placeholder for the spaces in a run of single characters, so the run is decoded as one word.
_GAP = "\x1f"
_SPACERS = ".-_*~/" + _GAP
_SPACED_OUT_PATTERN = r"(^|\s)(\S \S(?: \S)+)([.,;:!?]*(?:\s|$))"

# Channel costs, as negative log probabilities.
_LOOKALIKE_COST = 1.5
_STRAY_SYMBOL_COST = 8.0
_PUNCTUATION_COST = 1.0
_INSERTED_SPACER_COST = 1.5
_DOUBLED_LETTER_COST = 7.0
_ELONGATION_COST = 0.5

# Long words are split into segments, which are decoded in batches of bounded size.
_SEGMENT_LENGTH = 64
_SEGMENTS_PER_BATCH = 8192


def restore_texts(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Replace ``text`` with its deobfuscated words, lowercased and joined by single spaces.

    Null text becomes an empty string. Words with no letters, such as numbers, are left unchanged.
    """
    broadcast_model = share(docs.sparkSession, model)

    def restore_batch(texts):
        words = restore_words(texts, broadcast_model.value)
        word_lists = pa.ListArray.from_arrays(
            words.bounds, words.vocabulary.take(words.codes)
        )
        return pc.binary_join(word_lists, " ")

    return docs.withColumn("text", apply_text_udf(restore_batch, "string"))


def restore_words(texts: pa.Array, model: CharacterModel) -> Words:
    """Tokenize the texts and replace each word with its most likely decoding."""
    words = Words.of(_mark_letter_gaps(texts))
    characters = code_points(pc.utf8_lower(words.vocabulary))
    starts, sizes = _find_ambiguous_segments(characters)
    restored = characters.copy()
    for offset in range(0, len(starts), _SEGMENTS_PER_BATCH):
        batch = slice(offset, offset + _SEGMENTS_PER_BATCH)
        positions = concat_ranges(starts[batch], sizes[batch])
        restored[positions] = viterbi_decode(
            *build_lattice(characters, positions), sizes[batch], model
        )
    lines = restored[restored > 0].tobytes().decode("utf-32-le").replace(_GAP, " ")
    return words.respelled(pc.split_pattern(pa.array([lines]), "\n").flatten()[:-1])


def _mark_letter_gaps(texts: pa.Array) -> pa.Array:
    def replace_spaces(match: re.Match) -> str:
        return match[1] + match[2].replace(" ", _GAP) + match[3]

    has_gaps = pc.match_substring_regex(texts, _SPACED_OUT_PATTERN)
    marked = [
        re.sub(_SPACED_OUT_PATTERN, replace_spaces, text)
        for text in texts.filter(has_gaps).to_pylist()
    ]
    return pc.replace_with_mask(texts, has_gaps, pa.array(marked, texts.type))


def _is_one_of(characters: np.ndarray, charset: str) -> np.ndarray:
    return np.array([chr(code) in charset for code in range(129)]).take(
        characters, mode="clip"
    )


def _find_ambiguous_segments(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return segment offsets and sizes for words with a letter and multiple possible decodings."""
    is_end = characters == ord("\n")
    stops = np.flatnonzero(is_end) + 1
    starts = stops - np.diff(stops, prepend=0)
    has_alternatives = (
        _is_one_of(characters, "".join(LOOKALIKES))
        | _is_one_of(characters, _SPACERS) & ~np.roll(is_end, -1)
        | (characters == np.roll(characters, 1))
    )
    has_letter = np.logical_or.reduceat(
        encode_symbols(characters) != WORD_BREAK, starts
    )
    is_ambiguous = has_letter & np.logical_or.reduceat(has_alternatives, starts)
    starts = starts[is_ambiguous]
    stops = stops[is_ambiguous]
    n_segments = -((starts - stops) // _SEGMENT_LENGTH)
    starts = np.repeat(starts, n_segments) + _SEGMENT_LENGTH * concat_ranges(
        np.zeros_like(n_segments), n_segments
    )
    return starts, np.minimum(np.repeat(stops, n_segments) - starts, _SEGMENT_LENGTH)


def build_lattice(
    characters: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per position and their costs, which are infinite for invalid ones.

    The candidates are the original character, a deletion (0), and up to two lookalike letters.
    """
    prev2, prev, current, following = (
        characters.take(positions + s, mode="wrap") for s in range(-2, 2)
    )
    lookalike_table = np.zeros((129, 2), np.uint32)
    for char, letters in LOOKALIKES.items():
        lookalike_table[ord(char), : len(letters)] = [ord(letter) for letter in letters]
    candidates = np.column_stack(
        [
            current,
            np.zeros_like(current),
            lookalike_table.take(current, axis=0, mode="clip"),
        ]
    )
    is_first = prev == ord("\n")
    is_last = following == ord("\n")
    is_punct = (current == ord("!")) & (encode_symbols(following) == WORD_BREAK) | (
        current == ord("(")
    ) & is_first
    is_leet = (candidates[:, 2] > 0) & ~is_punct
    is_inner_spacer = _is_one_of(current, _SPACERS) & ~is_first & ~is_last
    is_elongated = (current == prev) & ((current == prev2) | (current == following))
    costs = np.where(candidates > 0, _LOOKALIKE_COST, np.inf)
    costs[:, 0] = np.select(
        [is_leet, encode_symbols(current) == WORD_BREAK],
        [_STRAY_SYMBOL_COST, _PUNCTUATION_COST],
    )
    costs[:, 1] = np.select(
        [is_inner_spacer, is_elongated, current == prev],
        [_INSERTED_SPACER_COST, _ELONGATION_COST, _DOUBLED_LETTER_COST],
        np.inf,
    )
    return candidates, costs


def viterbi_decode(
    candidates: np.ndarray, costs: np.ndarray, sizes: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return the best-path candidate per position for concatenated lattices of the given sizes."""
    stops = np.cumsum(sizes)
    is_last = np.zeros(len(candidates), bool)
    is_last[stops - 1] = True
    symbols = encode_symbols(candidates)
    pos = stops - sizes
    context = np.full(len(sizes), WORD_START)
    cost = np.zeros(len(sizes))
    active, backpointers = np.arange(len(sizes)), []
    while len(active):
        path, arc = np.nonzero(np.isfinite(costs[pos]))
        pos, context, cost = (
            pos[path],
            context[path],
            cost[path] + costs[pos[path], arc],
        )
        is_emitted = candidates[pos, arc] > 0
        symbol = symbols[pos, arc]
        cost += is_emitted * model.surprise(context, symbol)
        context = np.where(is_emitted, advance_contexts(context, symbol), context)
        # Paths with the same position and context have the same future costs, so keep the cheapest.
        # The same holds for a lattice's completed paths, so give them a common context.
        context[is_last[pos]] = WORD_START
        order = np.lexsort((cost, context, pos))
        best = order[run_starts(pos[order], context[order])]
        backpointers.append((active[path[best]], pos[best], arc[best]))
        active = np.flatnonzero(~is_last[pos[best]])
        pos = pos[best[active]] + 1
        context = context[best[active]]
        cost = cost[best[active]]
    decoded = np.zeros(len(candidates), np.uint32)
    best_paths = np.empty(0, np.int64)
    for parent, pos, arc in reversed(backpointers):
        best_paths = np.append(best_paths, np.flatnonzero(is_last[pos]))
        decoded[pos[best_paths]] = candidates[pos[best_paths], arc[best_paths]]
        best_paths = parent[best_paths]
    return decoded
