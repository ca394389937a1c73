"""Identify the language of documents with a string kernel.

The kernel is the blended-spectrum presence kernel (Ionescu, Popescu and Cahill, 2014): the number
of character n-grams, up to a maximum length, that two texts share, normalized so that
self-similarity is 1. Kernel ridge regression fits a one-vs-rest output for each language. The
Nyström method restricts it to a few landmark documents, so training is one distributed sum of
small matrices, and scoring is one matrix product per batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import from_blobs
from claimloom.llm.documents import class_sizes, in_sample, text_or_empty
from claimloom.llm.tasks import apply_text_udf, share, aggregate_array

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_TEXTS_PER_BATCH = 64
# 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lowercase character n-grams of length 1 to ``longest`` into ``2 ** bits`` features."""

    longest: int = 4
    bits: int = 16

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield matrices with one L2-normalized row per text. Row dot products are kernel values."""
        features = np.empty((_TEXTS_PER_BATCH, 1 << self.bits), np.float32)
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = pc.utf8_lower(texts[start : start + _TEXTS_PER_BATCH]).to_pylist()
            for row, text in zip(features, batch):
                present = self._columns_of(f" {text} ")
                np.multiply(
                    present, np.float32(np.count_nonzero(present) ** -0.5), out=row
                )
            yield features[: len(batch)]

    def _columns_of(self, text: str) -> np.ndarray:
        characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        present = np.zeros(1 << self.bits, bool)
        hashes = np.zeros(len(characters) + 1, np.uint32)
        for shift in range(min(self.longest, len(characters))):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ characters[shift:]
            ) * _HASH_MULTIPLIER
            present[(hashes >> 32 - self.bits).astype(np.intp)] = True
        return present


class LanguageModel(NamedTuple):
    """A fitted language classifier.

    ``weights`` has one column per language: the sum of the landmark feature vectors, weighted by
    the regression coefficients.
    """

    languages: tuple[str, ...]
    spectrum: NgramHasher
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 5_000,
    landmarks: int = 256,
    reg_param: float = 0.01,
    hasher: NgramHasher = NgramHasher(),
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using up to about ``docs_per_language`` rows per language.

    About ``landmarks`` documents, split evenly across languages, serve as landmarks. Rows with a
    null language or no letters are ignored. If no rows remain, an empty model is returned.
    """
    valid_docs = docs.select("doc_id", "lang", text_or_empty().alias("text")).filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN)
    )
    class_counts = class_sizes(valid_docs, "lang")
    languages = tuple(class_counts)
    if not languages:
        return LanguageModel((), hasher, np.zeros((1 << hasher.bits, 0), np.float32))
    landmarks_per_language = max(landmarks // len(languages), 16)
    landmark_docs = valid_docs.filter(
        in_sample("lang", class_counts, landmarks_per_language)
    )
    packed = _packed_rows(
        landmark_docs, hasher, most=2 * landmarks_per_language * len(languages)
    )
    broadcast_landmarks = share(docs.sparkSession, _Landmarks(packed))
    n_landmarks = len(packed)

    def add_normal_equations(batch, acc):
        blocks = [
            features @ broadcast_landmarks.value.rows.T
            for features in hasher.presence(batch["text"])
        ]
        kernel = np.vstack(blocks, dtype=np.float64)
        targets = np.eye(len(languages))[
            pc.index_in(batch["lang"], pa.array(languages))
        ]
        acc += kernel.T @ np.hstack([kernel, targets])

    train_docs = valid_docs.filter(in_sample("lang", class_counts, docs_per_language))
    sums = aggregate_array(
        train_docs, add_normal_equations, n_landmarks, n_landmarks + len(languages)
    )
    basis = _Landmarks(packed).rows
    # Diagonal jitter keeps the system nonsingular when two landmarks are near duplicates.
    penalty = reg_param * (basis @ basis.T + 1e-3 * np.eye(n_landmarks))
    dual_coef = np.linalg.solve(sums[:, :n_landmarks] + penalty, sums[:, n_landmarks:])
    return LanguageModel(languages, hasher, basis.T @ dual_coef.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its ``score``, clipped to [0, 1], for each row.

    The result is ``und`` with score 0 if the text is null or has no letters, or the model is empty.
    Ties go to the language that sorts first. Null and duplicate IDs are passed through.
    """
    broadcast_model = share(docs.sparkSession, model)

    def predict(texts):
        languages, hasher, weights = broadcast_model.value
        if not languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        outputs = np.vstack(
            [features @ weights for features in hasher.presence(texts)],
            dtype=np.float64,
        )
        has_letter = np.asarray(pc.match_substring_regex(texts, _LETTER_PATTERN))
        labels = np.where(
            has_letter, np.array(languages)[outputs.argmax(axis=1)], UNDETERMINED
        )
        scores = np.where(has_letter, outputs.max(axis=1).clip(0, 1).round(4), 0)
        return list(zip(labels.tolist(), scores.tolist()))

    prediction = apply_text_udf(predict, "struct<lang_pred: string, score: double>")
    return docs.select("doc_id", prediction.alias("best")).select("doc_id", "best.*")


def _packed_rows(docs: DataFrame, hasher: NgramHasher, most: int) -> np.ndarray:
    """Collect up to ``most`` distinct n-gram presence vectors as a bit-packed matrix."""

    def pack_features(texts):
        return [
            np.packbits(row > 0).tobytes()
            for features in hasher.presence(texts)
            for row in features
        ]

    packed_df = docs.select(
        apply_text_udf(pack_features, "binary").alias("bits")
    ).distinct()
    sample = packed_df.orderBy(F.xxhash64("bits")).limit(most).toArrow()
    return from_blobs(sample["bits"], np.uint8)[0].reshape(-1, 1 << hasher.bits - 3)


@dataclass
class _Landmarks:
    """Landmark feature vectors, bit-packed for broadcast and unpacked once per worker."""

    packed: np.ndarray

    @cached_property
    def rows(self) -> np.ndarray:
        features = np.unpackbits(self.packed, axis=1).astype(np.float32)
        features /= np.sqrt(features.sum(axis=1, keepdims=True))
        return features
