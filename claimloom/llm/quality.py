"""Document quality ranking learned from pairwise preferences.

In the Bradley-Terry model (1952), each document has a strength, and the probability that it is
preferred over another is the logistic function of their difference. Here strength is linear in the
text features, so fitting is logistic regression on pairwise feature differences with no intercept.
Strengths have no natural zero, so the decision threshold is a quantile over the whole corpus.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import run_starts
from claimloom.llm.documents import class_sizes
from claimloom.llm.tasks import apply_text_udf
from claimloom.llm.words import Words
from claimloom.operators.joins import lookup_join
from claimloom.operators.ranking import rank_rows
from claimloom.sources.scratch import Workspace, materialize

# Word category patterns. The fraction of a text's words matching each one is a feature.
WORD_KINDS = {
    "without a letter": r"^\PL+$",
    "with a digit": r"\pN",
    "with a symbol": r"""[^\pL\pM\pN.,;:?'"()-]""",
    "in capitals": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised": r"^\p{Lu}",
    "ending a sentence": r"[\pL\pN][.?!]$",
    "short": r"^\pL{1,3}$",
    "overlong": r"^.{25}",
}

# Strengths are quantized to integers and clamped, so their histogram is exact and bounded in size.
_STEPS_PER_UNIT = 1_000
_MAX_STEPS = 100_000


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    poor_fraction: float | None = None,
    pairs_per_doc: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if ``score >= 0.5``) per row.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor); other values and unknown ids are
    ignored. The score is the probability of being preferred over a document at the threshold. The
    lowest-ranked ``poor_fraction`` of documents fall below the threshold, which defaults to the
    quantile that best fits the labels. Equal strengths always get the same prediction.

    Null texts are treated as empty. If either label class is missing, every text scores 0.5. Null
    and duplicate ids are passed through, and empty input returns no rows.
    """
    features = materialize(text_features(docs), "quality-features")
    valid_labels = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .filter("quality IN (0, 1)")
        .join(features, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    with Workspace(docs.sparkSession, "quality") as workspace:
        valid_labels = workspace.keep(valid_labels)
        weights = fit_bradley_terry(
            features, preference_pairs(valid_labels, pairs_per_doc)
        )
        return grade_by_quantile(features, weights, poor_fraction, valid_labels)


def text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features``: length, diversity, repetition, ``WORD_KINDS`` ratios."""
    return docs.select(
        "doc_id", apply_text_udf(_compute_features, "array<float>").alias("features")
    )


def preference_pairs(labels: DataFrame, pairs_per_doc: int) -> DataFrame:
    """Build (``winner``, ``loser``) id pairs, at least ``pairs_per_doc`` per labeled document."""
    class_counts = class_sizes(labels, "quality")
    num_good = class_counts.get(1, 0)
    num_poor = class_counts.get(0, 0)
    if not (num_good and num_poor):
        return labels.selectExpr("doc_id AS winner", "doc_id AS loser").limit(0)
    ranked = rank_rows(labels, ["quality"], [F.xxhash64("doc_id"), "doc_id"])
    majority_size = max(num_good, num_poor)
    return (
        labels.sparkSession.range(pairs_per_doc * majority_size)
        .selectExpr(f"id % {majority_size} AS seat", f"id DIV {majority_size} AS turn")
        .selectExpr(
            f"1 + seat % {num_good} AS good", f"1 + (seat + turn) % {num_poor} AS poor"
        )
        .join(
            ranked.filter("quality = 1").selectExpr(
                "position AS good", "doc_id AS winner"
            ),
            "good",
        )
        .join(
            ranked.filter("quality = 0").selectExpr(
                "position AS poor", "doc_id AS loser"
            ),
            "poor",
        )
        .select("winner", "loser")
    )


def fit_bradley_terry(
    features: DataFrame, pairs: DataFrame, reg_param: float = 1e-4
) -> list[float]:
    """Fit feature weights to (``winner``, ``loser``) pairs, or return ``[]`` if there are none."""
    train_df = (
        pairs.select("winner", "loser")
        .join(features.toDF("winner", "won"), "winner")
        .join(features.toDF("loser", "lost"), "loser")
        # Emit each pair in both orders, since logistic regression needs both classes.
        .selectExpr("stack(2, 1, won, lost, 0, lost, won) AS (label, own, other)")
        .selectExpr("label", "zip_with(own, other, (a, b) -> double(a) - b) AS lead")
    )
    with Workspace(features.sparkSession, "preferences") as workspace:
        train_df = workspace.keep(train_df)
        if train_df.isEmpty():
            return []
        estimator = LogisticRegression(
            fitIntercept=False, regParam=reg_param, maxIter=500
        )
        model = estimator.fit(
            train_df.select("label", array_to_vector("lead").alias("features"))
        )
        return model.coefficients.toArray().tolist()


def grade_by_quantile(
    features: DataFrame,
    weights: list[float],
    poor_fraction: float | None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Score against the ``poor_fraction`` quantile or, if None, the best fit to ``labels``."""
    strengths = features.select("doc_id", _strength(weights).alias("strength"))
    if poor_fraction is None:
        threshold = _best_threshold(lookup_join(strengths, labels, ["doc_id"]))
    else:
        threshold = _quantile(strengths, poor_fraction)
    score = 1 / (1 + F.exp((threshold - F.col("strength")) / _STEPS_PER_UNIT))
    scored = strengths.select("doc_id", F.round(score, 6).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _strength(weights: list[float]) -> Column:
    weighted_sum = sum(
        (F.col("features")[i] * weight for i, weight in enumerate(weights)), F.lit(0.0)
    )
    quantized = F.round(weighted_sum * _STEPS_PER_UNIT)
    return F.greatest(F.least(quantized, F.lit(_MAX_STEPS)), F.lit(-_MAX_STEPS)).cast(
        "int"
    )


def _quantile(strengths: DataFrame, fraction: float) -> float:
    """Return the highest strength with at most ``fraction`` of the documents below it."""
    histogram = sorted(strengths.groupBy("strength").count().collect())
    cum_counts = list(accumulate((count for _, count in histogram), initial=0))
    candidates = (
        row.strength
        for row, n in zip(histogram, cum_counts)
        if n <= fraction * cum_counts[-1]
    )
    return max(candidates, default=0)


def _best_threshold(labeled: DataFrame) -> float:
    """Return the midpoint of the first threshold range that minimizes misclassified labels."""
    net_good_expr = F.zeroifnull(F.sum(2 * F.col("quality") - 1)).alias(
        "good_less_poor"
    )
    histogram = (
        labeled.groupBy("strength").agg(net_good_expr).toArrow().sort_by("strength")
    )
    if not len(histogram):
        return 0
    strengths, net_good = (column.to_numpy() for column in histogram.columns)
    # Raising the threshold past a strength misclassifies its good documents and corrects poor ones.
    errors = np.cumsum(net_good) - net_good
    first = int(errors.argmin())
    last = first + int(np.append(errors[first:] != errors[first], True).argmax()) - 1
    return float(strengths[max(first - 1, 0)] + strengths[last]) / 2


def _compute_features(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    doc_indices = words.owners()
    word_counts = words.counts()

    def mean_per_doc(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, word_values, len(texts)) / np.maximum(
            word_counts, 1
        )

    doc_word_keys = doc_indices << 32 | words.codes
    is_first_occurrence = np.zeros(len(doc_word_keys))
    is_adjacent_repeat = np.ones(len(doc_word_keys))
    is_first_occurrence[run_starts(np.sort(doc_word_keys))] = 1
    is_adjacent_repeat[run_starts(doc_word_keys)] = 0
    category_masks = (
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in WORD_KINDS.values()
    )
    ratios = [mean_per_doc(np.asarray(mask)[words.codes]) for mask in category_masks]
    ratios += [mean_per_doc(1 - is_first_occurrence), mean_per_doc(is_adjacent_repeat)]
    mean_word_length = mean_per_doc(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    )
    words_per_line = word_counts / (pc.count_substring(texts, "\n").to_numpy() + 1)
    length_features = np.log1p([word_counts, mean_word_length, words_per_line])
    return list(
        np.vstack([ratios, np.sqrt(ratios), length_features]).T.astype(
            np.float32, order="C"
        )
    )
