"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built with Spark.

Each key maps to one block of eight 64-bit words (one cache line) and sets one bit in each word.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import mix64
from claimloom.llm.tasks import OutputSchema

_WORDS_PER_BLOCK = 8
_BITS_PER_KEY = 16


class BloomFilter(NamedTuple):
    blocks: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test membership of 64-bit keys, with no false negatives and ~0.1% false positives."""
        block_ids, masks = _block_and_masks(keys, len(self.blocks))
        return (self.blocks[block_ids] & masks != 0).all(axis=1)


def build_bloom_filter(keys: DataFrame, max_bytes: int) -> BloomFilter:
    """Build a Bloom filter from a single-column DataFrame of hashes.

    Its size is capped at ``max_bytes``. Exceeding its capacity only raises the false positive rate.
    """
    target_blocks = math.ceil(keys.count() * _BITS_PER_KEY / (64 * _WORDS_PER_BLOCK))
    num_blocks = max(1, min(target_blocks, max_bytes // (8 * _WORDS_PER_BLOCK)))
    word_cols = [f"word_{i}" for i in range(_WORDS_PER_BLOCK)]
    output_schema = OutputSchema(
        ", ".join(f"{name} long" for name in ["block", *word_cols])
    )

    def compute_masks(batches):
        for batch in batches:
            block_ids, masks = _block_and_masks(batch[0].to_numpy(), num_blocks)
            yield output_schema.batch(block_ids, *masks.T)

    merged = (
        keys.mapInArrow(compute_masks, output_schema.schema)
        .groupBy("block")
        .agg(*map(F.bit_or, word_cols))
    )
    block_ids, *masks = (column.to_numpy() for column in merged.toArrow().columns)
    blocks = np.zeros((num_blocks, _WORDS_PER_BLOCK), np.int64)
    blocks[block_ids] = np.column_stack(masks)
    return BloomFilter(blocks)


def _block_and_masks(
    keys: np.ndarray, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    bit_positions = (
        mix64(keys.view(np.uint64)).view(np.int64)[:, None]
        >> 6 * np.arange(_WORDS_PER_BLOCK)
        & 63
    )
    return keys % num_blocks, 1 << bit_positions
