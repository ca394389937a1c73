"""Find runs of repeated word n-grams ("strands") in a corpus.

Each n-gram is an edge in the corpus's De Bruijn graph, and nearly all edges occur only once. To
filter those out cheaply, documents are hash-partitioned into blocks, and each block emits its
distinct edges as packed 32-bit fingerprints. Counts are summed per fingerprint shard, and edges
found in multiple documents are joined back to their blocks. Because of this pre-aggregation, even a
passage that appears in every document is emitted only once per block.

Fingerprint collisions can overestimate an edge's frequency, but never underestimate it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import (
    sizes_to_offsets,
    from_blobs,
    concat_ranges,
    enable_buffer_reuse,
    run_starts,
    to_blobs,
    window_hashes,
)
from claimloom.llm.tasks import OutputSchema
from claimloom.llm.words import Words

DIGEST_BYTES = 16

# About one in this many edges is an anchor that always starts a new strand, keeping rows small.
_ANCHOR_SPACING = 64
# Periodic text may contain no anchors, so strand length is also capped.
_MAX_EDGES = 512


@dataclass(frozen=True)
class FingerprintConfig:
    """Target block size and fingerprint width. Neither setting affects results."""

    block_bytes: int = 3 << 20
    fingerprint_bits: int = 32


def find_repeated_strands(
    texts: DataFrame, window: int, config: FingerprintConfig
) -> DataFrame:
    """Split runs of repeated edges into strands whose edges all have the same frequency.

    Returns one row per ``block`` and ``strand`` (a SHA-256 digest of the words), with the number of
    ``edges``, their ``frequency`` and, for multi-edge strands, the ``words``. ``doc_ids`` and
    ``starts`` list the occurrences in the block, in sorted order. ``previous`` is the preceding
    word if it is the same for all of them, and null otherwise.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = max(
        math.ceil(total_bytes / config.block_bytes),
        min(num_partitions, 1 + (total_bytes >> 20)),
    )
    counts_output = OutputSchema(
        "block long, shard long, fingerprints binary, counts binary"
    )
    strands_output = OutputSchema(
        "block long, strand binary, edges long, frequency long, words string, previous string,"
        " doc_ids array<long>, starts array<long>"
    )

    def extract_edges(docs: pa.Table) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the words, the edge start offsets, and packed (shard, fingerprint) edge keys."""
        enable_buffer_reuse()
        words = Words.of(docs["text"].combine_chunks())
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts() - window + 1, 0)
        )
        hashes = window_hashes(words.hashes(), window)[starts]
        shards = (hashes >> 32) * np.uint64(num_blocks) >> 32
        return (
            words,
            starts,
            shards << 32 | hashes & np.uint64((1 << config.fingerprint_bits) - 1),
        )

    def count_block_edges(docs):
        words, starts, keys = extract_edges(docs)
        keys, counts = _count_keys(keys, words.owners()[starts])
        shard_starts = run_starts(keys >> 32)
        bounds = np.append(shard_starts, len(keys))
        block_ids = np.full(len(shard_starts), docs["block"][0].as_py())
        fingerprints = to_blobs(keys.astype(np.uint32), bounds)
        return counts_output.table(
            block_ids, keys[shard_starts] >> 32, fingerprints, to_blobs(counts, bounds)
        )

    def merge_shard_counts(partial_counts):
        fingerprints, bounds = from_blobs(partial_counts["fingerprints"], np.uint32)
        totals = _shared_totals(
            fingerprints, from_blobs(partial_counts["counts"], np.int32)[0]
        )
        repeated = np.flatnonzero(totals)
        bounds = np.searchsorted(repeated, bounds)
        return counts_output.table(
            partial_counts["block"].to_numpy(),
            partial_counts["shard"].to_numpy(),
            to_blobs(fingerprints[repeated], bounds),
            to_blobs(totals[repeated], bounds),
        ).filter(np.diff(bounds) > 0)

    def build_strands(docs, global_counts):
        words, starts, keys = extract_edges(docs)
        frequency = _lookup_frequencies(keys, global_counts)
        starts, keys, frequency = (
            column[frequency > 0] for column in (starts, keys, frequency)
        )
        doc_idx = np.searchsorted(words.bounds, starts, "right") - 1
        anchors = np.cumsum(keys % _ANCHOR_SPACING == 0)
        first_edges = run_starts(
            doc_idx, starts - np.arange(len(starts)), frequency, anchors
        )
        run_positions = concat_ranges(
            np.zeros_like(first_edges), np.diff(first_edges, append=len(keys))
        )
        first_edges = np.flatnonzero(run_positions % _MAX_EDGES == 0)
        starts, doc_idx, edge_counts = (
            starts[first_edges],
            doc_idx[first_edges],
            np.diff(first_edges, append=len(keys)),
        )
        get_passage = _make_passage_getter(words, starts, edge_counts + window - 1)
        digests = (
            hashlib.sha256(get_passage(i)).digest()[:DIGEST_BYTES]
            for i in range(len(starts))
        )
        strand_ids = pa.array(digests, pa.binary()).dictionary_encode()
        doc_ids = docs["doc_id"].to_numpy()[doc_idx]
        offsets = starts - words.bounds[doc_idx]
        order = np.lexsort((offsets, doc_ids, strand_ids.indices.to_numpy()))
        bounds = sizes_to_offsets(np.bincount(strand_ids.indices.to_numpy()))
        first_occurrences = order[bounds[:-1]]
        previous_codes = _constant_value_per_group(
            np.where(offsets, words.codes[starts - 1], -1)[order], bounds
        )
        return strands_output.table(
            docs["block"].to_numpy()[doc_idx[first_occurrences]],
            strand_ids.dictionary,
            edge_counts[first_occurrences],
            frequency[first_edges[first_occurrences]],
            [
                get_passage(i) if edge_counts[i] > 1 else None
                for i in first_occurrences.tolist()
            ],
            words.vocabulary.take(pa.array(previous_codes, mask=previous_codes < 0)),
            *(
                pa.ListArray.from_arrays(bounds, column[order])
                for column in (doc_ids, offsets)
            ),
        )

    bucketed_df = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks))
    )
    partial_counts_df = bucketed_df.groupBy("block").applyInArrow(
        count_block_edges, counts_output.schema
    )
    global_counts_df = partial_counts_df.groupBy("shard").applyInArrow(
        merge_shard_counts, counts_output.schema
    )
    cogrouped = bucketed_df.groupBy("block").cogroup(global_counts_df.groupBy("block"))
    return cogrouped.applyInArrow(build_strands, strands_output.schema)


def _count_keys(keys: np.ndarray, doc_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct keys and their counts, negated for keys found in only one document."""
    order = np.argsort(keys)
    keys, doc_idx = keys[order], doc_idx[order]
    group_starts = run_starts(keys)
    bounds = np.append(group_starts, len(keys))
    signs = np.where(_constant_value_per_group(doc_idx, bounds) < 0, 1, -1)
    return keys[group_starts], (signs * np.diff(bounds)).astype(np.int32)


def _constant_value_per_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each group's value if it is constant within the group, otherwise -1."""
    changes = np.cumsum(np.diff(values, prepend=0) != 0)
    return np.where(
        changes[bounds[1:] - 1] == changes[bounds[:-1]], values[bounds[:-1]], -1
    )


def _shared_totals(fingerprints: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Map each partial count to its fingerprint's total, or 0 if it occurs in only one document."""
    enable_buffer_reuse()
    order = np.argsort(fingerprints)
    group_starts = run_starts(fingerprints[order])
    sums = np.add.reduceat(np.abs(counts[order]), group_starts, dtype=np.int64)
    totals = np.empty(len(order), np.int64)
    totals[order] = np.repeat(sums, np.diff(group_starts, append=len(order)))
    return np.where(totals == -counts, 0, totals)


def _lookup_frequencies(keys: np.ndarray, global_counts: pa.Table) -> np.ndarray:
    """Return each key's corpus frequency, or 0 if it occurs in only one document."""
    fingerprints, bounds = from_blobs(global_counts["fingerprints"], np.uint32)
    shards = np.repeat(
        global_counts["shard"].to_numpy().astype(np.uint64), np.diff(bounds)
    )
    match_idx = pc.index_in(keys, pa.array(shards << 32 | fingerprints))
    return np.append(from_blobs(global_counts["counts"], np.int64)[0], 0)[
        match_idx.fill_null(-1).to_numpy()
    ]


def _make_passage_getter(
    words: Words, starts: np.ndarray, sizes: np.ndarray
) -> Callable[[int], bytes]:
    """Return a lazy getter for passages, which overlap and are too large to materialize at once."""
    decoded_words = words.vocabulary.take(words.codes)
    text = Words.joined(decoded_words, " ")
    offsets = sizes_to_offsets(pc.binary_length(decoded_words).to_numpy() + 1)
    byte_starts = offsets[starts].tolist()
    byte_ends = (offsets[starts + sizes] - 1).tolist()
    return lambda i: text[byte_starts[i] : byte_ends[i]]
