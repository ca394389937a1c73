"""Training, persistence, scoring and evaluation of binary classifiers.

*Examples* are rows with categorical features and a boolean ``outcome``, which is null for unlabeled
rows. A model directory is a :class:`~claimloom.sources.store.TableStore`. Its ``model`` table
points to the fitted pipeline, so retraining switches scoring jobs to the new model atomically.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.measures import sum_or_zero
from claimloom.session import create_literal_df
from claimloom.sources.scratch import materialize
from claimloom.sources.store import Change, TableStore

_NUM_HASHED_FEATURES = 2**15

# Precision of the Gaussian prior on each coefficient (L2 penalty). It does not scale with the row
# count, so rare categories shrink toward the mean while frequent ones are barely affected.
_PRIOR_PRECISION = 8.0

# Training stops at convergence. Reaching this iteration limit raises an error.
MAX_ITERATIONS = 1000

# Number of score bins used to compute AUC.
_SCORE_STEPS = 10_000


def train(
    examples_df: DataFrame, feature_cols: Sequence[str], store: TableStore
) -> None:
    """Fit a logistic regression on the labeled examples and save it.

    Identical examples are first aggregated into one weighted row, so each optimizer iteration scans
    only the distinct feature combinations. Feature hashing needs no category index and handles
    unseen categories. Unless both classes are present, the model predicts the observed base rate.
    """
    weighted_df = materialize(
        examples_df.filter("outcome IS NOT NULL")
        .groupBy(*feature_cols, F.col("outcome").cast("int").alias("label"))
        .agg(F.count("*").alias("weight")),
        "examples",
    )
    row_count, positive_count = weighted_df.agg(
        sum_or_zero("weight"), sum_or_zero(F.col("weight") * F.col("label"))
    ).first()

    pipeline_path, iterations = None, 0
    if 0 < positive_count < row_count:
        hasher = FeatureHasher(
            numFeatures=_NUM_HASHED_FEATURES,
            inputCols=list(feature_cols),
            categoricalCols=list(feature_cols),
            outputCol="features",
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=_PRIOR_PRECISION / row_count,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
            probabilityCol="probabilities",
        )
        model = Pipeline(stages=[hasher, regression]).fit(weighted_df)
        iterations = model.stages[-1].summary.totalIterations
        if iterations >= MAX_ITERATIONS:
            raise ArithmeticError(
                f"The model has not converged after {iterations} iterations."
            )
        pipeline_path = f"pipelines/{uuid.uuid4().hex}"
        model.save(f"{store.root}/{pipeline_path}")
    summary = [
        (
            row_count,
            positive_count / row_count if row_count else 0.0,
            pipeline_path,
            iterations,
        )
    ]
    schema = "examples bigint, share double, pipeline string, iterations int"
    store.save("model", create_literal_df(store.spark, summary, schema))


def score(examples_df: DataFrame, store: TableStore) -> DataFrame:
    """Add a non-null ``probability`` column using the model saved in ``store``."""
    metadata = store.read("model").first()
    if metadata.pipeline is None:
        return examples_df.withColumn("probability", F.lit(metadata.share))
    scored_df = PipelineModel.load(f"{store.root}/{metadata.pipeline}").transform(
        examples_df
    )
    probability = vector_to_array("probabilities")[1]
    return scored_df.select(*examples_df.columns, probability.alias("probability"))


def quality(scores_df: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics over the labeled rows.

    ``auc`` is the probability that a random positive outranks a random negative, with ties counted
    as half. A calibrated model has a ``mean_probability`` close to the ``observed_share``.
    """
    bins_df = (
        scores_df.filter("outcome IS NOT NULL")
        .groupBy(F.floor(F.col("probability") * _SCORE_STEPS).alias("step"))
        .agg(
            F.count("*").alias("examples"),
            F.count_if("outcome").alias("positives"),
            F.count_if(~F.col("outcome")).alias("negatives"),
            F.sum("probability").alias("expected"),
        )
    )
    # This unpartitioned window only processes one row per score bin.
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("step")) - F.col("negatives") / 2
    )

    def average_per_example(column: str) -> Column:
        return F.try_divide(F.sum(column), F.sum("examples"))

    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return bins_df.withColumn("wins", F.col("positives") * negatives_below).agg(
        sum_or_zero("examples").alias("examples"),
        F.try_divide(F.sum("wins"), pair_count).alias("auc"),
        average_per_example("expected").alias("mean_probability"),
        average_per_example("positives").alias("observed_share"),
    )


def calibration(scores_df: DataFrame) -> DataFrame:
    """Compare predicted and observed positive rates across ten equal-width probability bins."""
    bin_start = F.least(F.floor(F.col("probability") * 10), F.lit(9)) / 10
    return (
        scores_df.filter("outcome IS NOT NULL")
        .groupBy(bin_start.alias("band_start"))
        .agg(
            F.count("*").alias("examples"),
            F.avg("probability").alias("mean_probability"),
            F.avg(F.col("outcome").cast("int")).alias("observed_share"),
        )
    )


def train_and_score(
    train_df: DataFrame,
    scoring_df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    store: TableStore,
) -> DataFrame:
    """Train on ``train_df``, score ``scoring_df`` with the saved model, and return the saved scores.

    Also writes the ``quality`` and ``calibration`` tables for those scores.
    """
    train(train_df, feature_cols, store)
    scores_df = store.save(
        "scores", score(scoring_df, store).select(key, "outcome", "probability")
    )
    store.apply(
        Change("quality", quality(scores_df)),
        Change("calibration", calibration(scores_df)),
    )
    return scores_df
