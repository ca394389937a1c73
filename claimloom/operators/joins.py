"""Skew-tolerant joins between large tables and derived lookup tables.

These joins use no broadcast hints. Spark broadcasts a side only if its size is under
``spark.sql.autoBroadcastJoinThreshold``, and these helpers give it accurate size statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.sources.scratch import materialize


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_largest_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the largest table that ``df`` reads. Joins do not inflate the result."""
    inputs = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return max(int(inputs.apply(n).stats().sizeInBytes()) for n in range(inputs.size()))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold."""
    return estimate_size_bytes(df) <= broadcast_limit(df.sparkSession)


def with_measured_size(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup to get accurate size statistics, unless it is already broadcastable.

    Intended for lookups much smaller than their input. Spark estimates an aggregate to be as large
    as its input, so it would shuffle the entire other side of a join before finding it is small.
    """
    return (
        lookup_df if is_broadcastable(lookup_df) else materialize(lookup_df, "lookup")
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to an aggregated ``lookup_df`` without sending a hot key to a single task.

    A plain join would read the lookup directly from its aggregation. Adaptive query execution (AQE)
    could then neither measure it nor split skewed partitions, as both need a shuffle directly below
    the join. Null-safe keys hash differently from the grouping keys, which forces that shuffle: AQE
    broadcasts the lookup if it is small, and otherwise splits the skewed partitions of ``df``.

    Null keys match each other. Filter them out of ``lookup_df`` if they should not match.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*aliases.values())


def salted_left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    salt_col: str,
    rows_per_bucket: int = 10_000,
) -> DataFrame:
    """Left-join to an arbitrarily skewed ``right_df`` by salting its hot keys.

    AQE cannot split the right side of a left join. Right rows with a hot key are therefore hashed
    into buckets on the unique ``salt_col``, which is then dropped, and matching left rows are
    replicated to every bucket. All other keys use a single bucket.
    """
    if is_broadcastable(right_df):
        return left_df.join(right_df.drop(salt_col), join_key, "left")
    hot_keys_df = with_measured_size(
        right_df.filter(F.isnotnull(join_key))
        .groupBy(join_key)
        .agg(F.ceil(F.count("*") / rows_per_bucket).alias("_count"))
        .filter("_count > 1")
    )
    if hot_keys_df.isEmpty():
        return left_df.join(right_df.drop(salt_col), join_key, "left")
    bucket = F.coalesce(F.pmod(F.xxhash64(salt_col), F.col("_count")), F.lit(0))
    salted_df = lookup_join(right_df, hot_keys_df, [join_key]).withColumn(
        "_block", bucket
    )
    buckets_df = with_measured_size(
        salted_df.filter("_count > 1").select(join_key, "_block").distinct()
    )
    return (
        lookup_join(left_df, buckets_df, [join_key])
        .fillna({"_block": 0})
        .join(salted_df.drop(salt_col, "_count"), [join_key, "_block"], "left")
        .drop("_block")
    )
