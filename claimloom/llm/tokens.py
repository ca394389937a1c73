"""Tokenize documents and split them into pieces that each fit in a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from claimloom.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    enable_buffer_reuse,
    to_blobs,
)
from claimloom.llm.documents import deduplicate_by_id, select_texts
from claimloom.llm.tasks import OutputSchema, share
from claimloom.llm.words import Words

_TOKENIZE_CHUNK_BYTES = 6 << 20
_TOKENS_PER_BATCH = 1 << 20
_WORDS_PER_CALL = 1024
_PLAIN_WORD_PATTERN = r"^\pL+[.,]?$"
_SPACING_PROBE = " It's  a\ttest,\n\n12 3 . é\r\n's "


class Encoder:
    """Encode texts to the same ids as the tokenizer, without special tokens, padding or truncation.

    If the tokenizer treats whitespace only as a word separator, each distinct word is encoded once
    and up to ``max_known`` words are cached, which is several times faster.
    """

    def __init__(self, tokenizer_file: str, max_known: int = 1_500_000):
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        per_word_ids = [
            token_id for word in _SPACING_PROBE.split() for token_id in self._ids(word)
        ]
        self._by_word = per_word_ids == self._ids(_SPACING_PROBE)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        if suffix:
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocab.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._max_known = max_known
        self._known: list[pa.Table] = [
            _build_token_table(pa.array([], pa.string()), [], [0])
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        if not self._by_word:
            ids = pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        words = Words.of(texts)
        ids = self._look_up(words.vocabulary).take(words.codes)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.bounds]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        cached = pa.concat_tables(self._known)
        cached = cached.filter(pc.is_in(cached["word"], vocabulary))
        cache_misses = vocabulary.filter(
            pc.invert(pc.is_in(vocabulary, cached["word"]))
        )
        self._known.append(
            pa.concat_tables([cached[:0], *self._learn(cache_misses)]).combine_chunks()
        )
        cached = pa.concat_tables([cached, self._known[-1]])
        if sum(map(len, self._known)) > self._max_known:
            # Frequent words tend to be cached first, so evict the newer half.
            del self._known[len(self._known) // 2 :]
        return (
            cached["ids"].combine_chunks().take(pc.index_in(vocabulary, cached["word"]))
        )

    def _learn(self, words: pa.Array) -> Iterator[pa.Table]:
        is_plain = (
            np.asarray(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
            & self._ends_word.any()
        )
        for mask, encode in (
            (is_plain, self._as_one_text),
            (~is_plain, self._word_by_word),
        ):
            subset = words.filter(mask)
            for start in range(0, len(subset), _WORDS_PER_CALL):
                yield encode(subset[start : start + _WORDS_PER_CALL])

    def _as_one_text(self, words: pa.Array) -> pa.Table:
        """Encode plain words as one string, which is twice as fast as encoding them separately.

        Each word should yield one end-of-word token, plus another for a trailing period or comma.
        """
        text = Words.joined(words, " ").decode()
        ids = np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )
        word_ends = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        expected_offsets = sizes_to_offsets(2 - np.asarray(pc.utf8_is_alpha(words)))
        if expected_offsets[-1] != len(word_ends) - 1:
            return self._word_by_word(words)
        return _build_token_table(words, ids, word_ends[expected_offsets])

    def _word_by_word(self, words: pa.Array) -> pa.Table:
        word_list = words.to_pylist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        return _build_token_table(
            words,
            encoding.ids,
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)),
        )


def _build_token_table(
    words: pa.Array, ids: Sequence[int], bounds: Sequence[int]
) -> pa.Table:
    id_lists = pa.ListArray.from_arrays(bounds, pa.array(ids, pa.uint32()))
    return pa.table({"word": words, "ids": id_lists})


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``token_ids`` (packed little-endian uint32). The tokenizer is broadcast, so
    executors do not need access to ``tokenizer_file``.

    A null or empty text produces one piece containing only ``end_id``. Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """
    output = OutputSchema(
        "doc_id long, piece int, start long, length long, token_ids binary"
    )
    broadcast_encoder = share(docs.sparkSession, Encoder(tokenizer_file))

    def tokenize_partition(batches):
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each task has only one core.
        enable_buffer_reuse()
        for batch in _coalesce_batches(batches):
            ids, bounds = broadcast_encoder.value.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
            token_counts = np.diff(bounds).astype(np.int64) + 1
            piece_counts = -(-token_counts // capacity)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            starts = piece_idx * capacity
            lengths = np.minimum(
                np.repeat(token_counts, piece_counts) - starts, capacity
            )
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), piece_counts)
            table = output.table(
                doc_ids,
                piece_idx,
                starts,
                lengths,
                to_blobs(ids, sizes_to_offsets(lengths)),
            )
            yield from table.to_batches(1 + _TOKENS_PER_BATCH // capacity)

    return select_texts(deduplicate_by_id(docs)).mapInArrow(
        tokenize_partition, output.schema
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches, since larger ones have proportionally fewer distinct words."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _TOKENIZE_CHUNK_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
