"""NumPy and Arrow array helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2 ** 64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_CACHE_BLOCK_SIZE = 1 << 14


def enable_buffer_reuse() -> None:
    """Configure this process to reuse memory buffers across chunks.

    By default, large buffers are released to the OS, so every chunk incurs new page faults. The C
    allocator retains them once a larger block has been freed, so this allocates and frees such a
    block and switches Arrow to that allocator.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    np.empty(31 << 20, np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that both high and low bits are well distributed."""
    values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    return values ^ (values >> 29)


def odd_multipliers(seed: int | tuple[int, ...], *shape: int) -> np.ndarray:
    """Generate random odd 64-bit integers, each defining a multiplicative hash function."""
    return np.random.default_rng(seed).integers(
        0, 1 << 64, shape, np.uint64
    ) | np.uint64(1)


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive 64-bit symbols."""
    hashes = np.zeros(max(len(symbols) - width + 1, 0), np.uint64)
    for start in range(0, len(hashes), _CACHE_BLOCK_SIZE):
        block = hashes[start : start + _CACHE_BLOCK_SIZE]
        for offset in range(start, start + width):
            block *= GOLDEN_RATIO_64
            block += symbols[offset : offset + len(block)]
        block[:] = mix64(block)
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def run_slices(*columns: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive rows that are equal in all columns."""
    boundaries = [*run_starts(*columns).tolist(), len(columns[0])]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` into binary blobs, which Spark transfers much faster than arrays or rows."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary blobs into values and offsets. Inverse of ``to_blobs``."""
    parts = blobs.to_pylist()
    sizes = (
        np.fromiter(map(len, parts), np.int64, len(parts)) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(parts), dtype), sizes_to_offsets(sizes)
