"""Score documents for toxicity after deobfuscating spellings such as ``1d10t`` or ``i d i o t``.

Deobfuscated words are matched against cues: words and prefixes that are significantly more frequent
in documents labelled toxic than in clean ones. Cue counts are the features of a logistic
regression. They are normalized by the square root of the document length, so two insults flag a
short comment but an incidental match does not flag a long document. There is no built-in word list.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.arrays import sizes_to_offsets, concat_ranges
from claimloom.llm.characters import (
    WORD_BREAK,
    CharacterModel,
    code_points,
    fit_character_model,
    encode_symbols,
)
from claimloom.llm.deobfuscation import restore_texts, restore_words
from claimloom.llm.documents import class_sizes, in_sample, select_texts
from claimloom.llm.tasks import apply_text_udf, share
from claimloom.llm.words import Words
from claimloom.sources.scratch import Workspace

# Appended to a cue to mark it as a prefix match.
WILDCARD = "*"

_SHORTEST_STEM = 3
_LONGEST_STEM = 12
_LONGEST_WORD = 40
# Smoothing term added to every document length so one word cannot dominate a very short text.
_EXTRA_WORDS = 50
_TEXT_BATCH_SIZE = 1024


class ToxicityModel(NamedTuple):
    characters: CharacterModel
    cues: list[str]
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = 5_000,
    max_cues: int = 512,
    l2_penalty: float = 0.001,
) -> ToxicityModel:
    """Fit a character model on all ``docs`` and a classifier on ``labels`` (``doc_id``, ``toxic``).

    The classifier trains on up to about ``docs_per_class`` documents per class, with near-duplicates
    removed. Labels other than 0 and 1, and labels with no matching document, are ignored. If either
    class has no examples, no cues are selected and all texts get the same score.
    """
    char_model = fit_character_model(docs)
    labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .dropna()
    )
    sampled_labels = labels.filter(
        in_sample("toxic", class_sizes(labels, "toxic"), docs_per_class)
    )
    max_examples = 3 * docs_per_class
    sampled_labels = sampled_labels.orderBy(F.hash("doc_id"), "doc_id", "toxic").limit(
        max_examples
    )
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        labelled = restore_texts(
            select_texts(docs).join(F.broadcast(sampled_labels), "doc_id"), char_model
        )
        examples = workspace.keep(_deduplicate_examples(workspace.keep(labelled)))
        cues = _select_significant_cues(examples, max_cues)

        def extract_features(texts):
            batches = (
                texts[start : start + _TEXT_BATCH_SIZE]
                for start in range(0, len(texts), _TEXT_BATCH_SIZE)
            )
            return [
                row
                for batch in batches
                for row in _build_cue_matrix(Words.of(batch), cues)
            ]

        features_df = examples.withColumn(
            "uses", apply_text_udf(extract_features, "array<float>")
        ).drop("text")
        table = features_df.limit(max_examples).toArrow().sort_by("doc_id")
    features = (
        table["uses"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), len(cues))
    )
    bias, *weights = _fit_logistic_regression(
        features, table["toxic"].to_numpy(), l2_penalty
    )
    return ToxicityModel(char_model, cues, np.array(weights), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5) for each row.

    Null and empty texts get the same score as any text without cues. Null and duplicate ids are
    passed through, and empty input produces no rows.
    """
    scored = docs.select(
        "doc_id", _toxicity_score_column(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns and the original text."""
    return docs.filter(_toxicity_score_column(docs.sparkSession, model) < threshold)


def _toxicity_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = share(spark, model)

    def score_texts(texts):
        char_model, cues, weights, bias = broadcast_model.value
        text_idx, cue_idx, values = _compute_cue_occurrences(
            restore_words(texts, char_model), cues
        )
        return _sigmoid(
            bias + np.bincount(text_idx, values * weights[cue_idx], len(texts))
        ).round(6)

    return apply_text_udf(score_texts, "double")


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash, so rare words in near-duplicates do not become cues."""
    shingles_sql = r"regexp_extract_all(text, '(?<!\\S)(?=(\\S+ \\S+ \\S+ \\S+))')"
    minhash_sql = f"coalesce(array_min(transform({shingles_sql}, p -> xxhash64(p))), xxhash64(text))"
    first_doc = F.min(F.struct("doc_id", "text")).alias("first")
    return (
        examples.groupBy("toxic", F.expr(minhash_sql))
        .agg(first_doc)
        .select("toxic", "first.*")
    )


def _select_significant_cues(examples: DataFrame, max_cues: int) -> list[str]:
    """Select the top cues that pass a likelihood-ratio test corrected for multiple comparisons."""
    words_sql = (
        r"explode(array_distinct(regexp_extract_all(text, '\\p{L}+', 0))) AS word"
    )
    word_counts = (
        examples.selectExpr("toxic", words_sql)
        .filter(F.length("word") <= _LONGEST_WORD)
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )
    vocab_size, total_toxic, total_clean = word_counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not (total_toxic and total_clean):
        return []
    base_rate = total_toxic / (total_toxic + total_clean)
    lengths_sql = (
        f"filter(sequence({_SHORTEST_STEM}, {_LONGEST_STEM}), n -> n < length(word))"
    )
    cues_sql = f"array_append(transform({lengths_sql}, n -> concat(left(word, n), '{WILDCARD}')), word)"
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    observed_rate = toxic_count / (toxic_count + clean_count)
    log_likelihood_ratio = toxic_count * F.log(observed_rate / base_rate)
    log_likelihood_ratio += F.zeroifnull(
        clean_count * F.log((1 - observed_rate) / (1 - base_rate))
    )
    ranked_cues = (
        word_counts.selectExpr(f"explode({cues_sql}) AS cue", "toxic", "clean")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            (observed_rate > base_rate) & (log_likelihood_ratio > math.log(vocab_size))
        )
        .orderBy(log_likelihood_ratio.desc(), "cue")
    )
    return [row.cue for row in ranked_cues.take(max_cues)]


def _find_cue_matches(
    words: pa.Array, cues: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return word and cue indices for each run of letters that matches a cue, in word order.

    All runs traverse a trie of the cues one letter at a time, and most are eliminated immediately.
    """
    transitions, terminal_cues = {}, {}
    for i, cue in enumerate(cues):
        state = 0
        for letter in cue.removesuffix(WILDCARD):
            state = transitions.setdefault(
                state << 32 | ord(letter), len(transitions) + 1
            )
        terminal_cues[2 * state + cue.endswith(WILDCARD)] = i
    transition_keys = pa.array(list(transitions), pa.int64())
    cue_lookup = np.array(
        [terminal_cues.get(key, -1) for key in range(2 * len(transitions) + 2)]
    )
    characters = code_points(words)
    is_letter = encode_symbols(characters) != WORD_BREAK
    positions = np.flatnonzero(is_letter > np.roll(is_letter, 1))
    states = np.zeros(len(positions), np.int64)
    matches = [np.empty((2, 0), np.int64)]
    while len(positions):
        transition_idx = (
            pc.index_in(states << 32 | characters[positions], transition_keys)
            .fill_null(-1)
            .to_numpy()
        )
        positions = positions[transition_idx >= 0] + 1
        states = transition_idx[transition_idx >= 0].astype(np.int64) + 1
        cue = cue_lookup[2 * states + is_letter[positions]]
        matches.append([positions[cue >= 0], cue[cue >= 0]])
    positions, cue = np.unique(np.hstack(matches), axis=1)
    return np.searchsorted(np.flatnonzero(characters == ord("\n")), positions), cue


def _compute_cue_occurrences(
    words: Words, cues: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, cue index and length-normalized value of each cue occurrence."""
    word_idx, cue_idx = _find_cue_matches(words.vocabulary, cues)
    match_counts = np.bincount(word_idx, minlength=len(words.vocabulary))
    positions = np.flatnonzero(match_counts.take(words.codes))
    codes = words.codes[positions]
    text_idx = np.searchsorted(words.bounds, positions, "right") - 1
    text_idx = np.repeat(text_idx, match_counts[codes])
    cue_idx = cue_idx[
        concat_ranges(sizes_to_offsets(match_counts)[codes], match_counts[codes])
    ]
    return text_idx, cue_idx, (words.counts()[text_idx] + _EXTRA_WORDS) ** -0.5


def _build_cue_matrix(words: Words, cues: list[str]) -> np.ndarray:
    text_idx, cue_idx, values = _compute_cue_occurrences(words, cues)
    matrix = np.zeros((len(words.counts()), len(cues)), np.float32)
    np.add.at(matrix, (text_idx, cue_idx), values)
    return matrix


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Return the bias followed by the weights, fitted by Newton's method with step halving."""
    # Add the empty text as a negative example so texts without cues are not classified as toxic.
    inputs = np.column_stack(
        [np.ones(len(features) + 1), np.pad(features, ((0, 1), (0, 0)))]
    )
    targets, weights = np.append(labels, 0), np.zeros(inputs.shape[1])

    def loss(weights: np.ndarray) -> float:
        margins = inputs @ weights * (1 - 2 * targets)
        return np.logaddexp(0, margins).sum() + l2_penalty / 2 * weights @ weights

    while True:
        probs = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (probs - targets) + l2_penalty * weights
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) >= loss(weights):
            step /= 2
            if gradient @ step < 1e-9:
                return weights
        weights -= step
