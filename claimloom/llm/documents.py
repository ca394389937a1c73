"""Shared helpers for selecting, deduplicating and sampling documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SAMPLE_BUCKETS = 1 << 52
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 3 MB, unless the session already configures a size.

    The default 64 MB batches are too large for Arrow's buffer pool, so each allocates new pages.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 3 << 20)


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` column for vectorized processing."""
    use_small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ID and, for each duplicate ID, keep the row whose content sorts last.

    Uniqueness is checked on the IDs first, to avoid shuffling content when there are no duplicates.
    """
    df = df.filter(F.isnotnull(id_col))
    if df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    window = Window.partitionBy(f"row.{id_col}").orderBy(F.desc(f"row.{content_col}"))
    return (
        df.select(F.struct("*").alias("row"))
        .withColumn("copy", F.row_number().over(window))
        .filter("copy = 1")
        .select("row.*")
    )


def class_sizes(df: DataFrame, label_col: str) -> dict:
    """Return row counts per non-null value of a low-cardinality label column, sorted by label."""
    return dict(
        sorted(df.filter(F.isnotnull(label_col)).groupBy(label_col).count().collect())
    )


def in_sample(label_col: str, class_counts: Mapping, rows_per_class: float) -> Column:
    """Return a stratified sampling predicate that selects about ``rows_per_class`` rows per class.

    Smaller classes are kept in full. Sampling uses a hash of ``doc_id``, so it is deterministic
    regardless of partitioning or retries.
    """
    hash_fraction = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_BUCKETS)) / _SAMPLE_BUCKETS
    )
    class_size = F.create_map(
        *(F.lit(x) for entry in class_counts.items() for x in entry)
    )[F.col(label_col)]
    return hash_fraction * class_size < rows_per_class if class_counts else F.lit(False)
