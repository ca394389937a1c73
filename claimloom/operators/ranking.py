"""Exact row numbers and running totals over groups too large for one task.

A window function processes each group in a single task. These operators split each group into
ordered blocks instead, and compute block offsets with a window over one summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.operators.joins import lookup_join, with_measured_size
from claimloom.sources.scratch import materialize

BLOCK_ROWS = 1_000_000


def number_rows_by_block(
    df: DataFrame,
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    sequence_col: str,
) -> DataFrame:
    """Add ``position`` (1-based within the group) and ``group_size`` without sorting the rows.

    ``block_cols`` define the block order, and ``sequence_col`` must be consecutive within a block.
    ``df`` is read twice, so it must be deterministic.
    """
    keys = [*group_cols, *block_cols]
    group_window = Window.partitionBy(*group_cols)
    rows_before = F.sum("_size").over(group_window.orderBy(*block_cols)) - F.col(
        "_size"
    )
    offsets = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_size"), F.min(sequence_col).alias("_first"))
        .select(
            *keys,
            (rows_before - F.col("_first") + 1).alias("_shift"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    return (
        lookup_join(df, with_measured_size(offsets), keys, "inner")
        .withColumn("position", F.col(sequence_col) + F.col("_shift"))
        .drop("_shift")
    )


def rank_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position`` within each group and ``group_size`` using a distributed sort.

    ``order_by`` should end with a unique column, which breaks ties and lets the sort spread
    skewed values across many tasks.
    """
    sorted_df = (
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"_block": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    # Range boundaries are resampled on every evaluation, so materialize to keep the blocks stable.
    materialized_df = materialize(sorted_df, "ranking")
    return number_rows_by_block(materialized_df, group_cols, ["_block"], "_row").drop(
        "_block", "_row"
    )


def add_running_total(
    ranked_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``output_col``, the running total of ``value_col`` per group, ordered by ``position``."""
    keys = [*group_cols, "_block"]
    df = ranked_df.withColumn("_block", F.expr(f"position DIV {block_rows}"))
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*keys)
        .agg(F.sum(value_col).alias("_total"))
        .select(*keys, F.sum("_total").over(preceding_blocks).alias("_before"))
    )
    block_running_total = F.sum(value_col).over(
        Window.partitionBy(*keys).orderBy("position")
    )
    return (
        lookup_join(df, with_measured_size(offsets), keys, "inner")
        .withColumn(
            output_col,
            F.coalesce("_before", F.lit(0)) + F.coalesce(block_running_total, F.lit(0)),
        )
        .drop("_block", "_before")
    )
