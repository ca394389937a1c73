"""Dictionary-encoded tokenization of text batches, so each distinct word is processed once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimloom.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, concat_ranges, mix64


class Words(NamedTuple):
    """Text ``i`` consists of the words ``vocabulary[codes[bounds[i] : bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize ``texts`` on ASCII whitespace. The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        bounds = sizes_to_offsets(pc.list_value_length(tokens).to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds).respelled(
            encoded.dictionary
        )

    def respelled(self, vocabulary: pa.Array) -> Words:
        """Replace the vocabulary entry for entry, dropping words that map to an empty string."""
        is_empty = pc.binary_length(vocabulary).to_numpy() == 0
        drop_indices = np.flatnonzero(is_empty[self.codes])
        bounds = self.bounds - np.searchsorted(drop_indices, self.bounds)
        return Words(vocabulary, np.delete(self.codes, drop_indices), bounds)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte chunks."""
        offsets = sizes_to_offsets(pc.binary_length(self.vocabulary).to_numpy())
        data = self.joined(self.vocabulary, "") + bytes(8)
        unaligned_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        chunk_counts = (np.diff(offsets) + 7) // 8
        chunk_offsets = np.repeat(offsets[:-1], chunk_counts) + 8 * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        remaining_bytes = (np.repeat(offsets[1:], chunk_counts) - chunk_offsets).astype(
            np.uint64
        )
        chunk_values = unaligned_view[chunk_offsets] << 8 * (
            8 - np.minimum(remaining_bytes, 8)
        )
        prefix_sums = np.cumsum(
            mix64(mix64(chunk_values) + remaining_bytes * GOLDEN_RATIO_64)
        )
        return np.diff(
            np.append(np.uint64(0), prefix_sums)[sizes_to_offsets(chunk_counts)]
        ).take(self.codes)

    @staticmethod
    def joined(words: pa.Array, separator: str) -> bytes:
        concatenated = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), separator
        )
        return concatenated.cast(pa.binary())[0].as_py()

    def spelled(self, start: int, stop: int) -> list[str]:
        """Decode the words in ``[start, stop)``, indexed across the whole batch."""
        return self.vocabulary.take(self.codes[start:stop]).to_pylist()
