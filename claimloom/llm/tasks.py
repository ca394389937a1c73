"""Helpers for running vectorized code in Spark tasks on chunks of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from claimloom.llm.arrays import enable_buffer_reuse, run_slices
from claimloom.llm.documents import text_or_empty, use_small_batches

CHUNK_BYTES = 4 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class OutputSchema:
    """A task's output schema, in both Spark and Arrow formats."""

    def __init__(self, ddl: str):
        self.schema = StructType.fromDDL(ddl)
        self._arrow = to_arrow_schema(self.schema)

    def batch(self, *columns: Sequence) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(columns), schema=self._arrow)

    def table(self, *columns: Sequence) -> pa.Table:
        return pa.Table.from_batches([self.batch(*columns)])


def chunk_slices(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice a batch into chunks of about ``target_bytes`` without splitting any text."""
    enable_buffer_reuse()
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    return run_slices((np.cumsum(sizes) - sizes) // target_bytes)


def apply_text_udf(func: Callable[[pa.Array], Sequence], ddl: str) -> Column:
    """Apply ``func`` to the ``text`` column in chunks. It must return one value per text."""
    use_small_batches(SparkSession.active())
    result_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(result_type)

    def apply_in_chunks(texts):
        results = [
            pa.array(func(texts[chunk]), arrow_type) for chunk in chunk_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply_in_chunks, result_type)(text_or_empty())


def aggregate_array(
    df: DataFrame, accumulate: Callable[[pa.RecordBatch, np.ndarray], None], *shape: int
) -> np.ndarray:
    """Aggregate ``df`` into an array by calling ``accumulate(batch, total)`` on every batch.

    Each task updates its own array in place, and Spark sums them element-wise, so only one array
    is collected to the driver regardless of the number of tasks.
    """
    output = OutputSchema("cell long, value double")

    def aggregate_partition(batches):
        total = np.zeros(shape)
        for batch in batches:
            accumulate(batch, total)
        nonzero_idx = np.flatnonzero(total)
        yield output.batch(nonzero_idx, total.ravel()[nonzero_idx])

    partial_sums = df.mapInArrow(aggregate_partition, output.schema)
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.ravel()[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


class _PickledWithCode:
    """Wrapper that unpickles as ``value``, even on workers that cannot import this package."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker caches one copy across its tasks."""
    return spark.sparkContext.broadcast(_PickledWithCode(value))


def estimate_file_count(materialized_df: DataFrame) -> int:
    """Estimate a file count for narrow rows from a materialized table, avoiding small files."""
    return max(
        materialized_df.sparkSession.sparkContext.defaultParallelism,
        materialized_df.count() // 250_000,
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup as soon as each step's result is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
