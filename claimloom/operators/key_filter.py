"""Shuffle-free prefiltering to separate out rows that a keyed join or window cannot affect.

Key sets too large to broadcast are encoded in a Bloom filter using one byte per key. It has no false
negatives and a false positive rate of about 1 in 30, so the exact operation must still follow.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import broadcast_limit, estimate_largest_input_bytes
from claimloom.sources.scratch import COMPACT_CODEC, materialize

# Splits rows into possible matches and definite non-matches for a key set. Rows with equal keys
# always go to the same output.
KeySplitter = Callable[[DataFrame], tuple[DataFrame, DataFrame]]

# Bloom filter size cap. Beyond this many keys, the false positive rate increases.
MAX_FILTER_BYTES = 64 << 20

# Memory per key in a broadcast hash table. File-based estimates are about 20 times too low.
_BROADCAST_KEY_BYTES = 64
_WORDS_PER_BLOCK = 32


def should_split(rows: DataFrame) -> bool:
    """Return whether auto-broadcast is enabled and an input of ``rows`` exceeds its threshold."""
    return 0 <= broadcast_limit(rows.sparkSession) < estimate_largest_input_bytes(rows)


def no_split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Treat every row as a possible match (no-op splitter)."""
    return rows, rows.limit(0)


def build_key_splitter(keys_df: DataFrame, key_count: int | None = None) -> KeySplitter:
    """Build a splitter for a join with ``keys_df``.

    Input rows must contain the key columns, with matching types. Passing ``key_count`` avoids a
    scan of ``keys_df``; it is only used to size the filter.
    """
    if key_count is None:
        key_count = keys_df.count()
    if key_count * _BROADCAST_KEY_BYTES > broadcast_limit(keys_df.sparkSession):
        return _build_bloom_splitter(keys_df, key_count)
    return lambda rows: tuple(
        rows.join(keys_df, keys_df.columns, how) for how in ("semi", "anti")
    )


def build_duplicate_key_splitter(
    rows: DataFrame, columns: Sequence[str]
) -> KeySplitter:
    """Build a splitter for the duplicate keys in ``rows``. Null keys compare equal."""
    if not should_split(rows):
        return no_split
    duplicates_df = (
        rows.groupBy(*columns).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    )
    keys_df = materialize(duplicates_df.select(*columns), "repeated", COMPACT_CODEC)
    return _build_bloom_splitter(keys_df, keys_df.count())


def _build_bloom_splitter(keys_df: DataFrame, key_count: int) -> KeySplitter:
    """Build a splitter backed by a blocked Bloom filter.

    Each key sets four bits in one 64-bit word. The filter is broadcast with one block per row.
    """
    num_blocks = max(
        math.ceil(min(key_count, MAX_FILTER_BYTES) / (8 * _WORDS_PER_BLOCK)), 1
    )
    key_hash = F.xxhash64(*keys_df.columns)

    def extract_index(shift: int, modulus: int) -> Column:
        return (F.shiftrightunsigned(key_hash, shift) % modulus).cast("int")

    block_index = extract_index(30, num_blocks)
    word_index = extract_index(25, _WORDS_PER_BLOCK)
    mask = F.lit(0).cast("bigint")
    for shift in (1, 7, 13, 19):
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.expr("1L"), extract_index(shift, 64))
        )
    dense_words_sql = f"transform(sequence(0, {_WORDS_PER_BLOCK - 1}), n -> nvl(try_element_at(words, n), 0L))"
    bloom_df = materialize(
        keys_df.groupBy(block_index.alias("_filter_block"), word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .groupBy("_filter_block")
        .agg(F.expr("map_from_entries(collect_list((word, bits))) AS words"))
        .selectExpr("_filter_block", f"{dense_words_sql} AS _filter_words"),
        "filter",
    )
    is_hit = F.get("_filter_words", word_index).bitwiseAND(mask).eqNullSafe(mask)

    def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        probed_df = rows.join(
            F.broadcast(bloom_df), block_index == F.col("_filter_block"), "left"
        )
        return tuple(
            probed_df.filter(condition).drop(*bloom_df.columns)
            for condition in (is_hit, ~is_hit)
        )

    return split
