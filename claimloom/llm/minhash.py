"""Compute MinHash signatures and verify candidate pairs within a single task.

Verification follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012). The signatures of a candidate
pair are compared one batch at a time, and the pair is pruned as soon as its posterior probability
of meeting the threshold becomes negligible. Remaining pairs are verified on their full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimloom.llm.arrays import (
    sizes_to_offsets,
    from_blobs,
    odd_multipliers,
    concat_ranges,
    window_hashes,
)
from claimloom.llm.words import Words

_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Two documents are near duplicates if the Jaccard similarity of their shingle sets (runs of
    ``shingle_words`` words) is at least ``threshold``. Banding and pruning each have a false negative
    rate of about ``miss_probability`` at the threshold, and a much lower rate above it. There are
    no false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    hashes: int = 256
    batch: int = 32

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.shingle_words > 0 and self.banding):
            raise ValueError(
                "These hashes cannot reach the miss probability at this threshold."
            )

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def banding(self) -> tuple[int, int] | None:
        """The most selective (bands, rows per band) that meets ``miss_probability``, or None."""
        for rows in range(self.hashes, 0, -1):
            for bands in range(1, self.hashes // rows + 1):
                if (1 - self.threshold**rows) ** bands <= self.miss_probability:
                    return bands, rows
        return None

    @cached_property
    def fewest_matches(self) -> list[int]:
        """The minimum cumulative hash matches a pair needs after each batch to avoid pruning.

        Under a uniform prior, ``m`` matches out of ``n`` give the similarity a Beta(m + 1, n - m + 1)
        posterior. Its mass above the threshold ``t`` equals P(Binomial(n + 1, t) <= m).
        """
        n_batches = math.ceil(self.hashes / self.batch)
        t = self.threshold
        min_matches = []
        for n in (min(self.batch * i, self.hashes) for i in range(1, n_batches + 1)):
            pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches.append(
                sum(
                    mass < self.miss_probability / n_batches for mass in accumulate(pmf)
                )
            )
        return min_matches


def hash_shingles(words: Words, width: int) -> Iterator[np.ndarray]:
    """Yield the 64-bit hashes of each text's distinct shingles."""
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < width:
            yield window_hashes(hashes[start:stop], max(stop - start, 1))
        else:
            sorted_shingles = np.sort(shingles[start : stop - width + 1])
            yield sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]


def compute_signatures(texts: pa.Array, config: SimilarityConfig) -> tuple:
    """Return the word count, shingle count, digest, signature and LSH band keys for each text.

    Texts with the same digest have the same words. The signature keeps one byte of each hash.
    """
    lowercased = pc.ascii_lower(texts)
    words = Words.of(lowercased)
    multipliers, increments, band_weights = odd_multipliers(0, 3, config.hashes)
    multipliers = multipliers.astype(np.uint32)
    increments = increments.astype(np.uint32)
    shingle_counts = np.zeros(len(texts), np.int64)
    minhashes = np.full((len(texts), config.hashes), 0xFFFFFFFF, np.uint32)
    for row, shingles in enumerate(hash_shingles(words, config.shingle_words)):
        shingle_counts[row] = len(shingles)
        for offset in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = (
                shingles[offset : offset + _SHINGLES_PER_BATCH, None].astype(np.uint32)
                * multipliers
            )
            permuted += increments
            np.minimum(minhashes[row], permuted.min(axis=0), out=minhashes[row])
    bands, rows = config.banding
    band_keys = (
        (minhashes * band_weights)[:, : bands * rows]
        .reshape(-1, bands, rows)
        .sum(axis=2)
    )
    normalized_texts = (
        b" ".join(text.split()) for text in lowercased.cast(pa.binary()).to_pylist()
    )
    digests = [
        hashlib.sha256(normalized).digest()[:16] for normalized in normalized_texts
    ]
    signatures = [row.tobytes() for row in (minhashes >> 8).astype(np.uint8)]
    return (
        words.counts(),
        shingle_counts,
        digests,
        signatures,
        list(band_keys.view(np.int64)),
    )


def find_components(tile: pa.Table, config: SimilarityConfig) -> np.ndarray:
    """Return each document's connected ``component`` after merging near duplicates in the tile.

    Two documents are compared if they share a band, are not yet connected, and differ in ``met``.
    Documents with the same ``met`` value are compared in another tile. Merged components take the
    ID of the one that appears first in the tile.
    """
    encoded = tile["component"].combine_chunks().dictionary_encode()
    component = encoded.indices.to_numpy().copy()
    groups = tile["met"].to_numpy()
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    signatures = from_blobs(tile["signature"], np.uint8)[0].reshape(len(tile), -1)
    threshold = config.exact_threshold
    shingle_sets = None
    for row in range(len(tile) - 1):
        candidates = row + np.flatnonzero(
            (component[row:] != component[row]) & (groups[row:] != groups[row])
        )
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        candidates = filter_candidates(signatures, row, candidates, config)
        if len(candidates):
            shingle_sets = shingle_sets or _ShingleSets(
                tile["text"].combine_chunks(), config.shingle_words
            )
            connected = component[
                np.append(shingle_sets.similar(row, candidates, threshold), row)
            ]
            component[np.isin(component, connected)] = connected.min()
    return encoded.dictionary.to_numpy()[component]


def filter_candidates(
    signatures: np.ndarray, row: int, candidates: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Return the ``candidates`` that pass the sequential test against the signature at ``row``."""
    matches = np.zeros(len(candidates), np.int64)
    for batch_idx, min_matches in enumerate(config.fewest_matches):
        if not len(candidates):
            break
        batch = signatures[:, batch_idx * config.batch : (batch_idx + 1) * config.batch]
        matches += (batch[candidates] == batch[row]).sum(axis=1)
        candidates = candidates[matches >= min_matches]
        matches = matches[matches >= min_matches]
    return candidates


class _ShingleSets:
    """Exact shingle sets for texts with at least one word, dictionary-encoded rather than hashed."""

    def __init__(self, texts: pa.Array, width: int):
        words = Words.of(pc.ascii_lower(texts))
        counts = np.maximum(words.counts() - width + 1, 1)
        starts = concat_ranges(words.bounds[:-1], counts)
        stops = np.repeat(words.bounds[1:], counts)
        shingle_ids = np.zeros(len(starts), np.int64)
        for shift in range(width):
            word_ids = (words.codes.take(starts + shift, mode="clip") + 1) * (
                starts + shift < stops
            )
            encoded = pa.array(shingle_ids << 32 | word_ids).dictionary_encode()
            shingle_ids = encoded.indices.to_numpy().astype(np.int64)
        self._sets = [
            np.unique(shingle_ids[start:stop])
            for start, stop in pairwise(sizes_to_offsets(counts))
        ]
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._marked = np.zeros(len(shingle_ids), bool)

    def similar(
        self, row: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        self._marked[self._sets[row]] = True
        is_shared = self._marked[
            np.concatenate([self._sets[candidate] for candidate in candidates.tolist()])
        ]
        self._marked[self._sets[row]] = False
        intersection_sizes = np.add.reduceat(
            is_shared, sizes_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        union_sizes = self._sizes[row] + self._sizes[candidates] - intersection_sizes
        return candidates[
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ]
