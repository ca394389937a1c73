"""Detect and remove documents that contain exact or approximate copies of benchmark items.

Texts are tokenized into lowercase words with non-alphanumeric characters stripped. A document
matches an item of ``n`` words if one of its passages is within a word-level edit distance
(insertions, deletions and substitutions) of ``max_edit_share * n``.

Every window of ``n`` words is a candidate, unless it shares too few bigrams with the items to be
within that distance. Candidates are embedded with CGK random walks and looked up by sampled
positions, and each hit is verified by exact edit distance. The corpus is scanned without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import concat_ranges, window_hashes
from claimloom.llm.documents import text_or_empty
from claimloom.llm.edit_search import find_closest_passage, walk_keys, walks_for_recall
from claimloom.llm.tasks import apply_text_udf, share
from claimloom.llm.words import Words
from claimloom.operators.joins import lookup_join
from claimloom.sources.scratch import materialize

_MATCHES_DDL = "array<struct<item_id: long, edits: int, end_word: long>>"
_WORDS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class MatchConfig:
    """Match threshold and search settings for benchmark decontamination.

    Exact copies are always found, and there are no false positives. ``target_recall`` is the
    probability of finding an item at the maximum edit distance. A benchmark larger than
    ``index_bytes`` is split into shards of about that size, each broadcast and searched in turn.
    """

    max_edit_share: float = 0.2
    target_recall: float = 0.99
    index_bytes: int = 2 << 20

    def __post_init__(self):
        if not (0 <= self.max_edit_share < 0.5 and 0 < self.target_recall < 1):
            raise ValueError(
                "max_edit_share must be below 0.5, and target_recall below 1."
            )

    def max_edits(self, length: int) -> int:
        return math.floor(self.max_edit_share * length + 1e-9)

    def walks(self, length: int) -> range:
        """Return the range of walks needed to reach the target recall for this item length.

        Longer items need more walks, so rounding the length up to a power of two is conservative.
        """
        rounded_length = max(8, 1 << (length - 1).bit_length())
        edits = math.ceil(self.max_edit_share * rounded_length)
        return range(walks_for_recall(rounded_length, edits, self.target_recall))


def find_items(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``edits`` and ``end_word`` for each document-item match.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``edits`` is the edit distance to the
    closest passage, and ``end_word`` is its exclusive end offset; ties go to the earliest passage.
    Null texts and texts with no words never match, on either side. Benchmark rows are deduplicated.
    Each row of ``docs`` is searched independently, so null and duplicate IDs are passed through.
    """
    match_dfs = [
        docs.select("doc_id", F.inline(matches))
        for matches in _build_match_columns(benchmark, config)
    ]
    return reduce(DataFrame.unionByName, match_dfs)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``fewest_edits`` per row of ``docs``."""
    match_stats = (
        find_items(docs, benchmark, config)
        .groupBy("doc_id")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.min("edits").alias("fewest_edits"),
        )
    )
    return lookup_join(docs.select("doc_id"), match_stats, ["doc_id"]).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "fewest_edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that have no ``find_items`` match, preserving all columns."""
    for shard, matches in enumerate(_build_match_columns(benchmark, config)):
        # Materialize between shards, or Spark would load every shard into the same worker.
        docs = (materialize(docs, "decontamination") if shard else docs).filter(
            F.size(matches) == 0
        )
    return docs


def _build_match_columns(benchmark: DataFrame, config: MatchConfig) -> Iterator[Column]:
    """Yield one column per benchmark shard, containing the matches in each document's text."""
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_shards = math.ceil(total_bytes / config.index_bytes)
    for shard in range(n_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        index = share(
            benchmark.sparkSession,
            _BenchmarkIndex(shard_items.distinct().toArrow(), config),
        )
        yield apply_text_udf(
            lambda texts, index=index: index.value.search(texts), _MATCHES_DDL
        )


def _normalize_words(texts: pa.Array) -> Words:
    words = Words.of(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    return words.respelled(pc.replace_substring_regex(lowercased, r"[^\pL\pN]+", ""))


class _LengthBucket(NamedTuple):
    """Benchmark items with the same word count, indexed by their sorted walk keys."""

    length: int
    max_edits: int
    walks: range
    keys: np.ndarray
    items: np.ndarray

    def window_starts(self, bigram_positions: np.ndarray, n_words: int) -> np.ndarray:
        """Return the start offsets of windows with enough benchmark bigrams to be a match.

        An edit changes at most two bigrams, so this filter has no false negatives.
        """
        min_bigrams = self.length - 1 - 2 * self.max_edits
        if min_bigrams < 1:
            return np.arange(n_words)
        min_starts = np.maximum(
            bigram_positions[min_bigrams - 1 :] - (self.length - 2), 0
        )
        counts = bigram_positions[: len(min_starts)] - min_starts + 1
        return np.unique(concat_ranges(min_starts[counts > 0], counts[counts > 0]))

    def collisions(self, windows: np.ndarray) -> list[tuple[int, int]]:
        """Return the distinct (window, item) index pairs that share a walk key."""
        keys = walk_keys(windows, self.walks)
        is_indexed = np.asarray(pc.is_in(keys.ravel(), pa.array(self.keys)))
        windows = np.flatnonzero(is_indexed) // keys.shape[1]
        keys = keys.ravel()[is_indexed]
        starts = np.searchsorted(self.keys, keys)
        sizes = np.searchsorted(self.keys, keys, "right") - starts
        pairs = np.unique(
            np.repeat(windows, sizes) << 32 | self.items[concat_ranges(starts, sizes)]
        )
        return [divmod(pair, 1 << 32) for pair in pairs.tolist()]


class _BenchmarkIndex:
    """Approximate-match index over one benchmark shard."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._ids = items["item_id"].to_pylist()
        self._words = _normalize_words(items["text"].combine_chunks())
        hashes = self._words.hashes()
        lengths = self._words.counts()
        # Map each bigram to a bitmask of the lengths (mod 64) of the items that contain it.
        self._pair_lengths = np.zeros(
            1 << min(22, len(hashes).bit_length() + 5), np.uint64
        )
        length_bits = np.uint64(1) << (np.repeat(lengths, lengths)[:-1] % 64).astype(
            np.uint64
        )
        np.bitwise_or.at(self._pair_lengths, self._pair_cells(hashes), length_bits)
        self._shelves = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices, walks = np.flatnonzero(lengths == length), config.walks(
                length
            )
            sequences = hashes[
                self._words.bounds[item_indices, None] + np.arange(length)
            ]
            n_batches = min(
                len(sequences), 1 + sequences.size * len(walks) // _WORDS_PER_BATCH
            )
            keys = np.vstack(
                [
                    walk_keys(batch, walks)
                    for batch in np.array_split(sequences, n_batches)
                ]
            )
            order = np.argsort(keys, axis=None)
            postings = keys.ravel()[order], item_indices[order // keys.shape[1]]
            self._shelves.append(
                _LengthBucket(length, config.max_edits(length), walks, *postings)
            )

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the verified ``(item_id, edits, end_word)`` matches for each text."""
        words = _normalize_words(texts)
        matches = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), (bucket, first, last) in sorted(
            self._candidates(words).items()
        ):
            start = max(first - bucket.length, words.bounds[text_idx])
            stop = min(last + 2 * bucket.length, words.bounds[text_idx + 1])
            item_words = self._words.spelled(
                *self._words.bounds[item_idx : item_idx + 2]
            )
            edits, end = find_closest_passage(item_words, words.spelled(start, stop))
            if edits <= bucket.max_edits:
                matches[text_idx].append(
                    (self._ids[item_idx], edits, start + end - words.bounds[text_idx])
                )
        return matches

    def _pair_cells(self, hashes: np.ndarray) -> np.ndarray:
        return (window_hashes(hashes, 2) & np.uint64(len(self._pair_lengths) - 1)).view(
            np.int64
        )

    def _candidates(
        self, words: Words
    ) -> dict[tuple[int, int], tuple[_LengthBucket, int, int]]:
        """Map (text, item) candidates to their bucket and first and last colliding window starts."""
        hashes, candidates = words.hashes(), {}
        length_masks = self._pair_lengths[self._pair_cells(hashes)]
        hit_positions = np.flatnonzero(length_masks)
        length_masks = length_masks[hit_positions]
        for bucket in self._shelves:
            bigram_positions = hit_positions[
                length_masks & np.uint64(1 << bucket.length % 64) > 0
            ]
            all_starts = bucket.window_starts(bigram_positions, len(hashes))
            batch_size = 1 + _WORDS_PER_BATCH // (len(bucket.walks) * bucket.length)
            for starts in (
                all_starts[i : i + batch_size]
                for i in range(0, len(all_starts), batch_size)
            ):
                text_indices = np.searchsorted(words.bounds, starts, "right") - 1
                positions = starts[:, None] + np.arange(bucket.length)
                in_bounds = positions < words.bounds[text_indices + 1, None]
                for window_idx, item_idx in bucket.collisions(
                    hashes.take(positions, mode="clip") * in_bounds
                ):
                    key = (int(text_indices[window_idx]), item_idx)
                    start = int(starts[window_idx])
                    _, first, last = candidates.get(key, (bucket, start, start))
                    candidates[key] = bucket, min(first, start), max(last, start)
        return candidates
