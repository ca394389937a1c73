"""Find word sequences within a small edit distance without an all-pairs comparison.

The random walk of Chakraborty, Goldenberg and Koucký (CGK, 2016) emits the word at a pointer,
then advances the pointer by a random bit that depends on the step and the word. Two walks
misaligned by an edit quickly resynchronize, so a small edit distance maps to a small Hamming
distance. Sampling a few positions then gives a locality-sensitive hash (LSH) key. The walk and
sampling are repeated until similar sequences share a key with high probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

from claimloom.llm.arrays import odd_multipliers

KEYS_PER_WALK = 4

_STEPS_PER_KEY = 4
_TRIALS = 1000
_WALKS_PER_TRY = 4


def walk_keys(sequences: np.ndarray, walks: range) -> np.ndarray:
    """Return a row of LSH keys for each row of word hashes. 0 marks padding after a short text."""
    n_sequences, length = sequences.shape
    n_steps = 2 * length  # A walk takes two steps per word on average.
    multipliers = odd_multipliers((length, walks.start), n_steps, len(walks), 1).astype(
        np.uint32
    )
    padded = np.pad(sequences.astype(np.uint32), ((0, 0), (0, 1))).ravel()
    pointers = np.tile(np.arange(n_sequences) * (length + 1), (len(walks), 1))
    embedded = np.empty((n_steps, len(walks), n_sequences), np.uint32)
    for multiplier, emitted in zip(multipliers, embedded):
        padded.take(pointers, out=emitted, mode="clip")
        # Padding always hashes to 0, so a pointer never advances past its row.
        pointers += emitted * multiplier >> 31
    weights = odd_multipliers(
        (length, walks.start, 1), _STEPS_PER_KEY, KEYS_PER_WALK, len(walks)
    )
    sampled = embedded[(weights >> 32) % np.uint64(n_steps), np.arange(len(walks))]
    return np.einsum("skwc,skw->ckw", sampled, weights).reshape(n_sequences, -1)


@cache
def walks_for_recall(length: int, edits: int, recall: float) -> int:
    """Estimate the number of walks needed to reach ``recall`` on randomly edited sequences.

    The theoretical distortion bound is loose, so key collisions are measured on random sequences.
    """
    rng = np.random.default_rng(length)
    originals, replacements = odd_multipliers(length, 2, _TRIALS, length + edits)
    edited = []
    for sequence, new_words in zip(originals.tolist(), replacements.tolist()):
        for word in new_words[:edits]:
            pos = rng.integers(length)
            edit_type = rng.integers(3)
            sequence[pos : pos + 1] = ([word], [], [word, sequence[pos]])[edit_type]
        edited.append(sequence[:length])
    before = originals[:, :length]
    after = np.array(edited, np.uint64)
    n_walks = 0
    # Target half the allowed miss rate to leave a margin for sampling error.
    while len(before) > (1 - recall) / 2 * _TRIALS:
        next_walks = range(n_walks, n_walks + _WALKS_PER_TRY)
        missed = (walk_keys(before, next_walks) != walk_keys(after, next_walks)).all(
            axis=1
        )
        before = before[missed]
        after = after[missed]
        n_walks = next_walks.stop
    return n_walks


def find_closest_passage(
    pattern: Sequence[str], text: Sequence[str]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the passage in ``text`` closest to ``pattern``.

    The distance is exact, computed with Myers's bit-vector algorithm (1999).
    """
    word_masks: dict[str, int] = {}
    for position, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_plus = full_mask
    vert_minus = 0
    edits = len(pattern)
    best = (edits, 0)
    for end, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_plus) + vert_plus) ^ vert_plus)
            | match_mask
            | vert_minus
        )
        horiz_plus = vert_minus | ~(diag_zero | vert_plus)
        horiz_minus = vert_plus & diag_zero
        edits += (horiz_plus >> last_row & 1) - (horiz_minus >> last_row & 1)
        vert_plus = (horiz_minus << 1 | ~(diag_zero | horiz_plus << 1)) & full_mask
        vert_minus = diag_zero & horiz_plus << 1 & full_mask
        best = min(best, (edits, end))
    return best
