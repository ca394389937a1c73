"""Patient segmentation by utilization, cost and denial rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.measures import total
from claimloom.functions.terms import is_denied
from claimloom.session import create_literal_df, run_concurrently
from claimloom.sources.scratch import materialize
from claimloom.sources.store import Change, TableStore
from claimloom.sources.tables import Tables

# Clustering features. Utilization and cost are log-transformed because they are long-tailed.
SEGMENT_FEATURES = {
    "claims": "log1p(total_claims)",
    "drugs": "log1p(drug_count)",
    "paid": "log1p(greatest(total_paid_usd, 0))",
    "denials": "denied_share",
}

# The width of a grid cell, in standard deviations.
_GRID_STEP = 0.05
_KMEANS_RUNS = 5


def aggregate_patient_usage(claims_df: DataFrame) -> DataFrame:
    """Compute claim count, distinct drug count, total paid and denial rate per patient."""
    return claims_df.groupBy("patient_id").agg(
        F.count("*").alias("total_claims"),
        F.count_distinct("drug_id").alias("drug_count"),
        total("paid_amount_usd").alias("total_paid_usd"),
        (F.count_if(is_denied()) / F.count("*")).alias("denied_share"),
    )


def fit_segments(
    usage_df: DataFrame, store: TableStore, num_segments: int = 5, seed: int = 42
) -> None:
    """Fit k-means on standardized patient features and save ``scaling`` and ``segment_means``.

    Produces fewer than ``num_segments`` segments if there are too few distinct feature vectors.
    """

    def build_scaling_stats(sql: str) -> Column:
        # A constant feature can have a standard deviation of a few ULPs, which scaling would amplify.
        factor = f"IF(min({sql}) < max({sql}), 1 / stddev_pop({sql}), 0)"
        return F.expr(f"array(coalesce(avg({sql}), 0), {factor})")

    stats = usage_df.agg(*map(build_scaling_stats, SEGMENT_FEATURES.values())).first()
    scaling = [
        (name, *stat) for name, stat in zip(SEGMENT_FEATURES, stats, strict=True)
    ]
    centroids = _fit_centroids(
        usage_df.select(_standardize_features(scaling).alias("point")),
        num_segments,
        seed,
    )

    scaling_df = create_literal_df(
        store.spark, scaling, "name string, mean double, factor double"
    )
    centroids_df = create_literal_df(
        store.spark, enumerate(centroids), "segment int, mean array<double>"
    )
    store.apply(Change("scaling", scaling_df), Change("segment_means", centroids_df))


def assign_segments(usage_df: DataFrame, store: TableStore) -> DataFrame:
    """Add the ``segment`` of the nearest saved centroid. Also works for unseen patients."""

    def build_squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(_point[{axis}] - {coord!r}D, 2)"
            for axis, coord in enumerate(centroid)
        )

    candidates = ", ".join(
        f"struct({build_squared_distance_sql(centroid)} AS distance, {segment} AS segment)"
        for segment, centroid in store.read("segment_means").collect()
    )
    return (
        usage_df.withColumn(
            "_point", _standardize_features(store.read("scaling").collect())
        )
        .withColumn("segment", F.expr(f"array_min(array({candidates})).segment"))
        .drop("_point")
    )


def patient_segments(
    tables: Tables, store: TableStore, num_segments: int = 5
) -> DataFrame:
    """Fit and save segments, numbered by ascending claim count, and assign every patient."""
    usage_df = materialize(aggregate_patient_usage(tables.claims), "patient-usage")
    fit_segments(usage_df, store, num_segments)
    return assign_segments(usage_df, store)


def _fit_centroids(
    points_df: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    """Return the sorted centroids from the best of several k-means runs.

    A single run can converge to a poor local optimum. Points are first aggregated into one weighted
    mean per cell of a fine grid, so iteration cost does not depend on the number of patients.
    """
    coords = [F.col("point")[axis] for axis in range(len(SEGMENT_FEATURES))]
    cells_df = materialize(
        points_df.groupBy(*(F.floor(coord / _GRID_STEP) for coord in coords))
        .agg(F.array(*map(F.avg, coords)).alias("mean"), F.count("*").alias("weight"))
        .select(array_to_vector("mean").alias("features"), "weight"),
        "patient-cells",
    )
    k = min(num_segments, cells_df.count())
    if k < 2:
        return [[0.0] * len(coords)]

    def fit_kmeans(run_seed: int) -> KMeansModel:
        # Fitting fails if initialization finds fewer than k centroids. Each init step adds another.
        kmeans = KMeans(k=k, seed=run_seed, initSteps=k - 1, maxIter=100, tol=5e-3)
        return kmeans.setWeightCol("weight").fit(cells_df)

    models = run_concurrently(
        points_df.sparkSession, fit_kmeans, range(seed, seed + _KMEANS_RUNS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _standardize_features(scaling: list[tuple[str, float, float]]) -> Column:
    scaled = {
        name: (F.expr(SEGMENT_FEATURES[name]) - mean) * factor
        for name, mean, factor in scaling
    }
    return F.array(*(scaled[name] for name in SEGMENT_FEATURES))
